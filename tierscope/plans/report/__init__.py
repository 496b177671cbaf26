"""The prefix cost report, its intermediate tables and its variants."""
