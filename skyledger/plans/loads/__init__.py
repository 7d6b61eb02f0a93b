"""Reports on the flat input batches for the approach table."""
