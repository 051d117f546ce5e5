"""Structured Streaming jobs over the file drop and the raw sales table."""
