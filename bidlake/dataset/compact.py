"""Compact the small files that incremental loads leave in a table's partitions."""

from __future__ import annotations

import json
import logging
import math
from collections.abc import Mapping
from datetime import timedelta
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, from_json, lit, pmod

from bidlake.errors import RowCountError
from bidlake.session import create_report_df, run_concurrently
from bidlake.sources.locations import Location, PathLike
from bidlake.sources.partitioned import PartitionedTable
from bidlake.sources.provenance import read_provenance, write_provenance
from bidlake.sources.tree import PUBLISHED_FOLDER_KEY
from bidlake.sources.writers import DEFAULT_ZSTD_LEVEL, write_without_shuffle

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 << 20

# Marks a partition as compacted. Compaction shrinks the data, so a size check alone could
# trigger it again.
_MARKER_NAME = "_compaction.json"


def open_any_table(spark: SparkSession, folder: PathLike) -> PartitionedTable:
    """Open the table in `folder`, inferring its partition column from the subfolder names."""
    root = Location.of(spark, folder)
    partition_keys = {
        name.partition("=")[0] for name in root.subfolder_names() if "=" in name
    }
    if len(partition_keys) != 1 or PUBLISHED_FOLDER_KEY in partition_keys:
        raise FileNotFoundError(f"{root} is not a partitioned table that bidlake wrote")
    return PartitionedTable(root, partition_keys.pop())


def _partition_file_stats(files: DataFrame) -> dict[str, list[int]]:
    stats_df = files.groupBy("label").agg(F.count("*"), F.sum("size_bytes"))
    return {label: totals for label, *totals in stats_df.collect()}


def _merge_files(
    table: PartitionedTable, file_counts: Mapping[str, int], target_size: int
) -> None:
    """Rewrite each partition in `file_counts` into the given number of similarly sized files."""
    label_col = table.label_column
    df = table.read(file_counts)
    offsets = accumulate(file_counts.values(), initial=0)
    id_ranges = {
        name: [start, count]
        for (name, count), start in zip(file_counts.items(), offsets)
    }
    id_range = from_json(lit(json.dumps(id_ranges)), "map<string, array<int>>")[
        col(label_col)
    ]
    file_id = id_range[0] + pmod(
        F.hash("_metadata.file_name", "_metadata.row_index"), id_range[1]
    )
    shuffled_df = df.withColumn("_file", file_id).repartitionById(
        sum(file_counts.values()), "_file"
    )

    metadata = {name: read_provenance(table.folder(name)) for name in file_counts}
    level = max(
        int(meta.get("zstd_level") or DEFAULT_ZSTD_LEVEL) for meta in metadata.values()
    )
    with table.staging() as staged:
        write_without_shuffle(shuffled_df.drop("_file"), staged.root, label_col, level)
        compacted_df = staged.read(schema=df.drop(label_col).schema.toDDL())
        before, after, file_stats = run_concurrently(
            table.spark,
            df.groupBy(label_col).count().collect,
            compacted_df.groupBy(label_col).count().collect,
            lambda: _partition_file_stats(staged.data_files()),
        )
        if sorted(before) != sorted(after):
            raise RowCountError(
                f"{table.root}: expected rows {before} but wrote {after}"
            )
        for name, totals in file_stats.items():
            (staged.folder(name) / _MARKER_NAME).write_json([target_size, *totals])
            if metadata[name]:
                write_provenance(
                    staged.folder(name), metadata[name] | {"zstd_level": level}
                )
        table.commit(staged, file_stats)


def compact_table(
    table: PartitionedTable,
    target_file_bytes: int = TARGET_FILE_BYTES,
    retention: timedelta = timedelta(0),
) -> DataFrame:
    """Compact partitions with more files than their size requires, and expire superseded files.

    Superseded files older than `retention` are deleted if this run wrote them, whether through a
    stream, a merge or a load. Files from earlier runs stay in `_superseded/` for manual cleanup.
    Returns each partition's file count and size before and after, and its remaining `stale_files`.
    """
    table.finish_pending()
    before = _partition_file_stats(table.data_files())
    target_counts = {
        name: math.ceil(size / target_file_bytes) or 1
        for name, (_, size) in before.items()
    }
    to_compact = {
        name: count
        for name, count in target_counts.items()
        if before[name][0] > count
        and (table.folder(name) / _MARKER_NAME).read_json()
        != [target_file_bytes, *before[name]]
    }
    if to_compact:
        _merge_files(table, to_compact, target_file_bytes)
    table.expire(retention)

    after, stale = map(
        _partition_file_stats, (table.data_files(), table.replaced_files())
    )
    if stale_bytes := sum(size for _, size in stale.values()):
        log.info("%s still stores %d bytes of replaced files", table.root, stale_bytes)
    report_rows = (
        {
            table.label_column: name,
            **dict(zip(("files_before", "bytes_before"), before[name])),
            **dict(zip(("files_after", "bytes_after"), after[name])),
            "stale_files": stale.get(name, [0])[0],
        }
        for name in sorted(before)
    )
    return create_report_df(
        table.spark,
        report_rows,
        f"{table.label_column} string, files_before bigint, bytes_before bigint,"
        " files_after bigint, bytes_after bigint, stale_files bigint",
    )
