"""Column functions for parsing scraped text. All use built-in Spark expressions."""
