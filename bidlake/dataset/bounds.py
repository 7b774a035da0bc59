"""Quick sanity checks on a tree's file count and total size."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, zeroifnull

from bidlake.dataset.convert import build_tree
from bidlake.sources.locations import Location, PathLike
from bidlake.sources.tree import open_existing_tables, list_tree_files

GIB = 1 << 30


@dataclass(frozen=True)
class Bounds:
    """Inclusive file count and size limits. The defaults suit a scrape of about 16 million rows."""

    min_files: int = 50
    max_files: int = 120
    min_bytes: int = 3 * GIB
    max_bytes: int = 6 * GIB


def check_bounds(
    spark: SparkSession, tree: PathLike, bounds: Bounds = Bounds()
) -> DataFrame:
    """Return one row with table, partition and file counts, total size and a `passed` flag."""
    files_df = list_tree_files(open_existing_tables(Location.of(spark, tree)))
    partitions_df = files_df.groupBy("table_name", "year_label").agg(
        count("*").alias("files"), F.sum("size_bytes").alias("bytes")
    )
    totals_df = partitions_df.agg(
        count_distinct("table_name").alias("table_count"),
        count("*").alias("partition_count"),
        zeroifnull(F.sum("files")).alias("file_count"),
        zeroifnull(F.sum("bytes")).alias("size_bytes"),
    )
    count_ok = col("file_count").between(bounds.min_files, bounds.max_files)
    size_ok = col("size_bytes").between(bounds.min_bytes, bounds.max_bytes)
    return totals_df.withColumns(
        {"count_ok": count_ok, "size_ok": size_ok, "passed": count_ok & size_ok}
    )


def verify_dataset_bounds(spark: SparkSession, source_dir: PathLike) -> DataFrame:
    """Convert the scrape and check the output's file count and size against the default bounds."""
    return check_bounds(spark, build_tree(spark, source_dir))
