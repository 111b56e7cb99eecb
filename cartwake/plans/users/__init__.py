"""User profiles, activity metrics and account linking."""
