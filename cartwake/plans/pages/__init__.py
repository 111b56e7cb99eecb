"""Page analytics: navigation between pages and dwell time."""
