"""Jobs that build, update, describe and publish the converted Parquet tree.

Each module provides a job that operates on a tree at a given path, plus a report function with the
signature `(spark, source_dir)` that converts a scrape in scratch space and runs the job on it.
"""
