"""Persisted tables that are updated incrementally with each new delivery and can resume after an interruption."""
