"""Structured Streaming monitors over delivered files, with exact lateness and exactly-once writes."""
