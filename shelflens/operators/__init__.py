"""DataFrame operators shared by multiple jobs."""
