"""Data sources: stored tables, the post feed and topics."""
