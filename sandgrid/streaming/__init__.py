"""Structured Streaming pipelines for staging, cleaning and running summaries."""
