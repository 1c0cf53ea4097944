"""Decode, profile and repair record payloads."""
