"""Validation of a converted tree against its source, and data quality profiles of the scrape."""
