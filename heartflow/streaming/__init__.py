"""Structured Streaming applications."""
