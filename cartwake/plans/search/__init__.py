"""Search analytics: keyword popularity, click-through and query refinements."""
