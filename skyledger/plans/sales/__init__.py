"""Reports and a price model over property sales and their area codes."""
