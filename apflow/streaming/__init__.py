"""Structured Streaming over landed invoice files."""
