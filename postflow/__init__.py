"""Stream social posts from a feed through a topic into a collection, and report on them."""

__version__ = "0.1.0"
