"""Structured Streaming jobs over the sales and house feeds."""
