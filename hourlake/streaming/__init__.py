"""Structured Streaming loaders of landed poller payloads."""
