"""Produce and consume purchases, text lines, food orders, posts and chat messages."""
