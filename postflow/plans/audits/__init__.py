"""Audit jobs that show where messages were lost, duplicated, delayed or corrupted."""
