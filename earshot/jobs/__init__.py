"""End-to-end batch jobs: skip prediction, scoring of new logs, and the skip report."""
