"""Structured Streaming jobs.

Each job takes a streaming DataFrame and an output directory and returns the running query. A
companion function opens the table it maintains. By default, a job processes all available data
and stops; pass a different `trigger` to keep it running. Jobs never drop late data, and a job
restarted with the same output directory resumes exactly where it stopped.
"""
