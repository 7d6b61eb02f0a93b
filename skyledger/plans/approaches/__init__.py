"""Reports and models over the stored approach table."""
