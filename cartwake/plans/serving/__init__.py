"""Import, audit, backup and restatement jobs for the key-value serving store."""
