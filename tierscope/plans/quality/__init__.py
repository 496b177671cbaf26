"""Data quality checks for log delivery lag and for input rows that the report would drop or mishandle."""
