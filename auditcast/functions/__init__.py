"""Column expressions: they build plans and start no jobs."""
