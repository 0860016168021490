"""Feature engineering: build one model-ready row per play from plays and catalogs."""
