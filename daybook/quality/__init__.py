"""Data quality checks on the raw tables, to run before reports are sent."""
