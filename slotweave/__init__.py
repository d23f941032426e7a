"""Keyed content lookups for templated campaign messages, built on Spark."""
