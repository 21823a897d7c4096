"""Structured Streaming jobs over landed API pages."""
