"""Ingest, enrich and analyze shop orders."""
