"""Staging views, the marts built on them, and mart refresh strategies."""
