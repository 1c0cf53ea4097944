"""Collect, store and aggregate broker and service metrics."""
