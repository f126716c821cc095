"""Data sources and storage: input tables, the data lake and its catalog entries."""
