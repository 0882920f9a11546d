"""Structured Streaming jobs over the hourly rain feed."""
