"""Explore the dataset with filters, ad hoc SQL, search and cross-table summaries."""
