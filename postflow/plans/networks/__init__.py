"""Graph analysis jobs for authors, titles and channels."""
