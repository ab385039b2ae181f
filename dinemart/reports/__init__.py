"""Analytical reports on the warehouse and the source dumps."""
