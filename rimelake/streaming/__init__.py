"""Structured Streaming jobs that apply each micro-batch to the store exactly once."""
