"""Individual steps of the main jobs, exposed for debugging unexpected results."""
