"""Structured Streaming jobs over the rating log, book files and wiki dumps."""
