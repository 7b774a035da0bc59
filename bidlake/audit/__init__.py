"""Audit reports that detect red flags in awards, notices and scrape history."""
