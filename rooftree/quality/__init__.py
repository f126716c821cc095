"""Checks for missing, late or anomalous data in the crawl, daily files, lookup and marts."""
