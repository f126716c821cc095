"""Ingest search requests, fetched pages and scraped rows into typed daily files."""
