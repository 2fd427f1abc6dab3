"""Readers and writers: stored tables, CSV sheets, sheet text lines, JSON and keyed tables."""
