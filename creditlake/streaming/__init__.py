"""Structured Streaming jobs over webhook run events and test results."""
