"""Entity resolution: link the listing ids that refer to the same home so it is counted once."""
