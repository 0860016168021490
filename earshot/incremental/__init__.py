"""Incremental updates of stored tables from new exports, at a cost proportional to the changes."""
