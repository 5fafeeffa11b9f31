"""Data sources: the source tables and the shared workspace for intermediate results."""
