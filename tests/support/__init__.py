"""Shared test helpers. All listings, pages and addresses here are synthetic."""
