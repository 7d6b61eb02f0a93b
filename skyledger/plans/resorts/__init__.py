"""Reports over resort listings."""
