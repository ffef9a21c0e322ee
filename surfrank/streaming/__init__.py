"""Streaming jobs over crawl output that arrives over time."""
