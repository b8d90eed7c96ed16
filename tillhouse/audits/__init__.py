"""Read-only data quality checks for the source data and a stored warehouse."""
