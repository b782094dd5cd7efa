"""Structured Streaming jobs over arriving sales pages."""
