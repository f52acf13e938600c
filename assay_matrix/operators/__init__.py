"""Table-to-table steps of the profiling jobs."""
