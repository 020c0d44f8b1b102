"""Data quality checks for missing, malformed, duplicate and inconsistent data."""
