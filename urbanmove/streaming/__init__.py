"""Structured Streaming jobs over staged feeds and landing folders."""
