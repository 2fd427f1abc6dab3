"""Streaming and incremental jobs."""
