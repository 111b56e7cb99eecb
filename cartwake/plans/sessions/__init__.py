"""Session-level and visit-level aggregations."""
