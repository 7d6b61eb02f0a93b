"""Data sources and sinks: tables, files, databases and the remote feed."""
