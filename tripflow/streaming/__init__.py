"""Structured Streaming jobs over landed raw trip files."""
