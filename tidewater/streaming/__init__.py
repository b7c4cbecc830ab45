"""Structured Streaming loaders: file arrivals, streaming silver and message decoding."""
