"""Data quality checks for input problems that the reports would silently ignore."""
