"""Load, conform and validate the action table."""
