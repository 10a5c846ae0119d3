"""Structured Streaming versions of the loads: payload merges, document loads and counts."""
