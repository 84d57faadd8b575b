"""Jobs that ingest posts into topics and collections, and recover lost data."""
