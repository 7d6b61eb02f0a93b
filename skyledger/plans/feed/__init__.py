"""Reports computed directly from landed feed responses."""
