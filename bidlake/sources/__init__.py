"""Data sources and sinks: scrape folders, partitioned tables and scratch space."""
