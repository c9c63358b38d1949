"""Data quality checks for constraints that Bronze does not enforce."""
