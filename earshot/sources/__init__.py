"""Readers for logs and catalogs, and writers for predictions and sorted play histories."""
