"""Streaming jobs: audit logs and the latest content rows."""
