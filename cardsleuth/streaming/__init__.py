"""Structured Streaming jobs that keep the cleaning and reporting tables current."""
