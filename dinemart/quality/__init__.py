"""Read-only data quality audits of the dumps and the warehouse."""
