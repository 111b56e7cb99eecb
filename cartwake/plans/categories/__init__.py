"""Product category analytics: popularity, audiences and trends."""
