"""Streaming materialized views. Late data is always included, and restarts lose no data."""
