"""Structured Streaming jobs over arriving pages, batches and export files."""
