"""Structured Streaming jobs over file streams of the tables."""
