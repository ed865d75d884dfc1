"""Structured Streaming jobs over landing upload files."""
