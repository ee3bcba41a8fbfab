"""Continuous loads of arriving files with Structured Streaming."""
