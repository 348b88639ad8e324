"""Clickstream and ad-click analytics for an online shop, as Spark batch and streaming jobs."""

__version__ = "0.1.0"
