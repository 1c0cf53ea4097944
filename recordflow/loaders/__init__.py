"""Incremental, idempotent batch loads into persistent tables."""
