"""DataFrame-to-DataFrame transforms used by the jobs."""
