"""Restartable streaming jobs that process a running scrape without dropping late data."""
