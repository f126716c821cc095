"""Rooftree: a daily pipeline from scraped for-sale listings to marts, reports and models."""

__version__ = "0.1.0"
