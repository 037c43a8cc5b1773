"""Data sources and sinks: declared schemas, CSV exports and stored tables."""
