"""The producer, consumer and live views, built on Structured Streaming."""
