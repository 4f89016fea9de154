"""DataFrame → DataFrame operators of the retention jobs."""
