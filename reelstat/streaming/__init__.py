"""Structured Streaming jobs over landing folders of rating and catalogue files."""
