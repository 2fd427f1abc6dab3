"""Row and aggregate operators over marks tables."""
