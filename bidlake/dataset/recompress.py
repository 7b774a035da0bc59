"""Recompress a tree in place and verify that its rows are unchanged."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    expr,
    format_string,
    nullifzero,
    regexp_extract,
    regexp_replace,
)

from bidlake.dataset.convert import build_tree
from bidlake.functions.hashing import row_checksum
from bidlake.plans.specs import KEY
from bidlake.session import map_concurrently, create_report_df, run_concurrently
from bidlake.sources.files import with_footers
from bidlake.sources.locations import Location, PathLike
from bidlake.sources.partitioned import PartitionedTable
from bidlake.sources.provenance import utc_now
from bidlake.sources.tree import ConvertedTable, open_existing_tables
from bidlake.sources.writers import FileFormat, encode_files

log = logging.getLogger(__name__)

REPORT_NAME = "_recompression_report.json"


def _partition_file_stats(table: PartitionedTable) -> dict[str, Row]:
    """Return each partition's size in bytes and the codecs and column layouts in its footers."""
    files = with_footers(table.data_files().filter("size_bytes > 0"))
    stats = files.groupBy("label").agg(
        F.sum("size_bytes").alias("size_bytes"),
        expr("array_join(sort_array(collect_set(codec)), ',') AS codec"),
        expr("array_join(sort_array(collect_set(layout)), '; ') AS layout"),
    )
    return {row.label: row for row in stats.collect()}


def rewrite_splits(
    table: PartitionedTable,
    labels: Iterable[str],
    target: Location,
    zstd_level: int | None,
) -> DataFrame:
    """Write each input split directly to its own file; see `encode_files`.

    A file that is read as a single split keeps its name.
    """
    stem = regexp_replace("_metadata.file_name", r"\.parquet$", "")
    name = concat_ws("-", stem, nullifzero(col("_metadata.file_block_start")))
    path = format_string(f"{table.folder_key}=%s/%s.parquet", table.label_column, name)
    rows = table.read(labels).withColumn("file_name", path).drop(table.label_column)
    return encode_files(rows, target, zstd_level)


def _aggregate_by_label(
    rows: DataFrame, label: Column, *aggs: Column
) -> dict[str, Row]:
    return {
        row.label: row
        for row in rows.groupBy(label.alias("label")).agg(*aggs).collect()
    }


def _partition_row_stats(table: PartitionedTable) -> dict[str, Row]:
    if not table.labels():
        return {}
    rows = table.read()
    return _aggregate_by_label(
        rows,
        col(table.label_column),
        count("*").alias("rows"),
        F.sum(row_checksum(rows.drop(table.label_column).columns)).alias("checksum"),
        count_distinct(KEY).alias("key_count"),
    )


def _recompress_partitions(
    table: ConvertedTable, old_files: dict[str, Row], file_format: FileFormat
) -> list[dict]:
    """Rewrite partitions that share a schema; commit those whose row count and checksum match."""
    with table.staging() as staged:
        before = _aggregate_by_label(
            rewrite_splits(table, old_files, staged.root, file_format.zstd_level),
            regexp_extract("file_name", "=([^/]+)/", 1),
            *(F.sum(name).alias(name) for name in ("rows", "checksum")),
        )
        after, new_files = run_concurrently(
            table.spark,
            lambda: _partition_row_stats(staged),
            lambda: _partition_file_stats(staged),
        )
        verified_labels = [
            label for label, stats in after.items() if stats[:3] == before[label]
        ]
        table.copy_provenance(verified_labels, staged)
        table.commit(staged, verified_labels)

    def build_report_row(label: str) -> dict:
        stats = {
            "table_name": table.spec.name,
            "year_label": label,
            "rows_before": before[label].rows,
            "bytes_before": old_files[label].size_bytes,
            "content_equal": label in verified_labels,
        }
        if label in after:
            stats |= {
                "rows_after": after[label].rows,
                "keys_after": after[label].key_count,
                "codec_after": new_files[label].codec,
                "bytes_after": new_files[label].size_bytes,
                "size_ratio": new_files[label].size_bytes / old_files[label].size_bytes,
            }
        return stats

    return [build_report_row(label) for label in sorted(before)]


def _recompress_table(table: ConvertedTable, file_format: FileFormat) -> list[dict]:
    table.finish_pending()
    stats_by_layout = defaultdict(dict)
    for label, file_stats in _partition_file_stats(table).items():
        stats_by_layout[file_stats.layout][label] = file_stats
    return [
        partition
        for layout_group in stats_by_layout.values()
        for partition in _recompress_partitions(table, layout_group, file_format)
    ]


def recompress_tree(
    spark: SparkSession, tree: PathLike, zstd_level: int | None = None
) -> DataFrame:
    """Rewrite every partition at the given ZSTD level, or uncompressed by default.

    Paths, labels, columns and provenance are preserved. A partition is replaced only if the rows
    read back from its new files match the original checksum. Returns before and after statistics
    for each partition, and writes their totals to a JSON report in the tree.
    """
    file_format = FileFormat(zstd_level)
    tree = Location.of(spark, tree)
    tables = open_existing_tables(tree)
    reports = map_concurrently(
        spark, lambda table: _recompress_table(table, file_format), tables
    )
    partitions = [partition for report in reports for partition in report]
    totals = {
        "partitions": len(partitions),
        "bytes_before": sum(partition["bytes_before"] for partition in partitions),
        "bytes_after": sum(partition.get("bytes_after", 0) for partition in partitions),
    }
    log.info("recompressed: %s", totals)
    (tree / REPORT_NAME).write_json(
        {"as_of": utc_now(), "zstd_level": zstd_level, **totals}
    )
    return create_report_df(
        spark,
        partitions,
        "table_name string, year_label string, rows_before bigint, rows_after bigint,"
        " keys_after bigint, content_equal boolean, codec_after string, bytes_before bigint,"
        " bytes_after bigint, size_ratio double",
    )


def recompress_dataset(spark: SparkSession, source_dir: PathLike) -> DataFrame:
    """Convert the scrape, rewrite it uncompressed, and compare each partition before and after."""
    return recompress_tree(spark, build_tree(spark, source_dir))
