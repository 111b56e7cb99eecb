"""Test suite for cartwake."""
