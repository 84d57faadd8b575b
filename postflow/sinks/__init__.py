"""Data sinks: document collections, versioned tables and the console."""
