"""Batch jobs that read dumps or tables, apply operators, and write stages or warehouse tables."""
