"""Storage for intermediate results, tables and job progress."""
