"""Track consumer groups: their offsets, lag, errors and latency."""
