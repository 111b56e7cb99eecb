"""Structured Streaming jobs over ad clicks and user actions.

Each job keeps its checkpoints and tables in a store directory and resumes from it on restart. No job sets a watermark
on click event time, so a late click always counts towards its event day.
"""
