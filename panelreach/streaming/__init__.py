"""Incremental processing of arriving tuning files with Structured Streaming."""
