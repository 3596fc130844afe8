"""Jobs that persist their results: the four pipeline stages, CSV ingestion and incremental updates."""
