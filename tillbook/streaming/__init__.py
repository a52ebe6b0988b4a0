"""Materialized views that Structured Streaming keeps consistent with their batch counterparts."""
