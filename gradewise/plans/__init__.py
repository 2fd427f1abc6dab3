"""Jobs: each reads stored tables and returns one result DataFrame."""
