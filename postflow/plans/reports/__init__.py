"""Reports on channels, authors, posts and titles."""
