"""Batch analyses of the ad-click log."""
