"""Incremental processing of newly landed deliveries with Structured Streaming."""
