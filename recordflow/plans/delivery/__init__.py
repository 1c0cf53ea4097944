"""Delivery tracking and exactly-once publishing."""
