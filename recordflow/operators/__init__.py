"""DataFrame transformations for records, consumer offsets, metrics and shop orders."""
