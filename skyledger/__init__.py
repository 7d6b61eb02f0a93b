"""Spark jobs that load a near-earth-object feed into a keyed table and build reports from it."""
