FROM imported_counters
