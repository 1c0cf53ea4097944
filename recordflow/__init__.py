"""Publish, consume, decode and audit streams of keyed messages with PySpark."""

__version__ = "0.1.0"
