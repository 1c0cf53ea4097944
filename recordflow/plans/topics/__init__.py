"""Store, copy, describe and profile topics."""
