"""Batch analyses, organized into one package per domain.

Each module defines DataFrame transformations and the jobs that run them against a source.
"""
