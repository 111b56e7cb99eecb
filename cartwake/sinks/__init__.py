"""Output sinks: report targets, streaming tables, the key-value serving store, record feeds and the console."""
