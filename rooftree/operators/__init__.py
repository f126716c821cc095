"""Generic DataFrame operators with no listing-specific logic. Each is robust to key skew."""
