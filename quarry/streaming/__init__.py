"""Structured Streaming jobs over the taxi topic and trip files."""
