"""Structured Streaming jobs that keep sales aggregates current as sales lines arrive."""
