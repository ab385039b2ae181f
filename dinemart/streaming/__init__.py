"""Structured Streaming jobs that keep warehouse tables up to date.

Late data is never dropped, so there are no watermarks. Unbounded history is kept in warehouse
tables; Spark's state store holds at most one row per business. Every write includes its
micro-batch's ID, so replaying a batch after a restart is idempotent.
"""
