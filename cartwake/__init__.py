"""Clickstream and ad-click analytics for e-commerce sites, built on Apache Spark."""

__version__ = "0.1.0"
