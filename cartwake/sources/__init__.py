"""Data sources: schema definitions, validated batch readers and streaming feeds."""
