"""Partitioned Parquet writers with two modes: a fast one and a deterministic one."""

from __future__ import annotations

import itertools
import json
import math
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    format_string,
    from_json,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from bidlake.functions.hashing import row_checksum, row_hash
from bidlake.functions.times import UNPARSED
from bidlake.sources.files import new_file
from bidlake.sources.locations import Location, file_writer

DEFAULT_ZSTD_LEVEL = 9
MAX_ZSTD_LEVEL = 22
# At or above this level, files are encoded with Arrow; see `encode_files`.
ULTRA_ZSTD_LEVEL = 20
ROWS_PER_FILE = 2_000_000
SALT_BUCKETS = 12

# Deterministic layout settings. Changing any of these changes the bytes of a rebuilt dataset.
ORDERED_ROWS_PER_FILE = 1_000_000
ORDERED_ROWS_PER_GROUP = 100_000
ORDERED_BYTES_PER_GROUP = 32 << 20
ORDERED_COPIES_PER_BUNDLE = 1_000
# High ZSTD levels are slow, so even small partitions are split into files written in parallel.
ORDERED_SMALL_FILES = 8
ORDERED_ROWS_PER_SMALL_FILE = 2_500
# At or above this level, a core encodes only a few MB/s, which is too slow for full-sized files.
SLOW_ZSTD_LEVEL = 16
ORDERED_ROWS_PER_SLOW_FILE = 100_000


@dataclass(frozen=True)
class FileFormat:
    """Compression and sort settings for Parquet output.

    Attributes:
        zstd_level: 1 to 22, or None for no compression.
        order_by: if set, each file is sorted by this column and the same rows always produce the
            same file names and bytes, regardless of input order and cluster size.
    """

    zstd_level: int | None = DEFAULT_ZSTD_LEVEL
    order_by: str | None = None

    def __post_init__(self) -> None:
        if self.zstd_level is not None and not 1 <= self.zstd_level <= MAX_ZSTD_LEVEL:
            raise ValueError(
                f"a ZSTD level is from 1 to {MAX_ZSTD_LEVEL}, not {self.zstd_level}"
            )

    @property
    def options(self) -> dict[str, str]:
        """Spark Parquet writer options for this compression level."""
        if self.zstd_level is None:
            return {"compression": "none"}
        return {
            "compression": "zstd",
            "parquet.compression.codec.zstd.level": str(self.zstd_level),
        }


def repartition_by_label(rows: DataFrame, label_column: str) -> DataFrame:
    """Rebalance by label so a small partition yields one file and a large one spans many tasks.

    The data is often skewed toward rows with unparseable dates, so those are salted up front.
    """
    salt = expr(
        f"IF({label_column} = '{UNPARSED}', pmod(hash({rows.columns[0]}), {SALT_BUCKETS}), 0)"
    )
    return (
        rows.withColumn("_salt", salt)
        .hint("rebalance", label_column, "_salt")
        .drop("_salt")
    )


def write_without_shuffle(
    rows: DataFrame,
    folder: Location,
    label_column: str,
    zstd_level: int | None,
    rows_per_file: int = 0,
) -> None:
    """Write one file per task and label, splitting at `rows_per_file` rows if it is set.

    File names are unique to each call, so the files can be moved into existing partitions.
    """
    if (zstd_level or 0) < ULTRA_ZSTD_LEVEL:
        options = FileFormat(zstd_level).options | {"maxRecordsPerFile": rows_per_file}
        file_writer(rows).partitionBy(label_column).options(**options).parquet(
            str(folder)
        )
        return
    file_index = expr(
        f"monotonically_increasing_id() DIV {rows_per_file}" if rows_per_file else "0"
    )
    pattern = f"{label_column}=%s/part-%05d-{uuid.uuid4().hex}-%d.parquet"
    file_name = format_string(pattern, label_column, spark_partition_id(), file_index)
    # Sort so that a retried task writes the same rows to each file, regardless of input order.
    sorted_df = rows.sortWithinPartitions(
        label_column, *rows.drop(label_column).columns
    )
    output_df = sorted_df.withColumn("file_name", file_name).drop(label_column)
    encode_files(output_df, folder, zstd_level).count()


def write_partitions(
    rows: DataFrame, folder: Location, label_column: str, file_format: FileFormat
) -> None:
    """Write rows to a new `folder`, partitioned as `<label_column>=<label>`."""
    if file_format.order_by:
        is_slow_level = (file_format.zstd_level or 0) >= SLOW_ZSTD_LEVEL
        rows_per_file = (
            ORDERED_ROWS_PER_SLOW_FILE if is_slow_level else ORDERED_ROWS_PER_FILE
        )
        sorted_df = _assign_files_and_sort(
            rows, label_column, file_format.order_by, rows_per_file
        )
        encode_files(sorted_df, folder, file_format.zstd_level).count()
        return
    balanced_df = repartition_by_label(rows, label_column)
    write_without_shuffle(
        balanced_df, folder, label_column, file_format.zstd_level, ROWS_PER_FILE
    )


def _file_count(rows: int, rows_per_file: int) -> int:
    min_files = min(ORDERED_SMALL_FILES, math.ceil(rows / ORDERED_ROWS_PER_SMALL_FILE))
    return max(min_files, math.ceil(rows / rows_per_file))


def _plan_files(row_counts: dict[str, int], rows_per_file: int) -> dict[str, dict]:
    """Assign each file a range within [0, 1] proportional to its row count.

    The largest files come first so that they are scheduled first. Returns, for each label, the
    number of `files`, the `start` of the first range, and the `width` of each range.
    """
    file_counts = {
        label: _file_count(count, rows_per_file) for label, count in row_counts.items()
    }
    plans = {}
    start = 0
    total = sum(row_counts.values())
    for label in sorted(
        file_counts, key=lambda label: -row_counts[label] / file_counts[label]
    ):
        width = row_counts[label] / file_counts[label] / total
        plans[label] = {
            "files": file_counts[label],
            "start": start / total,
            "width": width,
        }
        start += row_counts[label]
    return plans


def _bundle_duplicates(rows: DataFrame, max_copies: int) -> DataFrame:
    """Represent rows as bundles of `_copies` duplicates, indexed per distinct row by `_bundle`.

    Identical rows would all hash to the same file, so large groups are split to avoid skew.
    """
    size = ORDERED_COPIES_PER_BUNDLE
    if max_copies <= size:
        return rows.selectExpr("*", "0L AS _bundle", "1L AS _copies")
    counts = rows.groupBy(*rows.columns).agg(F.count("*").alias("_copies"))
    bundles = counts.selectExpr(
        "*", f"explode(sequence(0, (_copies - 1) DIV {size})) AS _bundle"
    )
    return bundles.withColumn(
        "_copies", expr(f"least(_copies - _bundle * {size}, {size})")
    )


def _assign_files_and_sort(
    rows: DataFrame, label_column: str, order_by: str, rows_per_file: int
) -> DataFrame:
    """Assign each row a `file_name` by content hash and sort the rows within each file.

    Files are balanced across tasks by row count. Hash partitioning on the file name could give
    one task several large files and make it a straggler.
    """
    columns = [name for name in rows.columns if name != label_column]
    key_counts = rows.groupBy(label_column, order_by).count()
    label_stats = (
        key_counts.groupBy(label_column).agg(F.sum("count"), F.max("count")).collect()
    )
    plans = _plan_files(
        {label: row_count for label, row_count, _ in label_stats}, rows_per_file
    )
    max_copies = max((max_per_key for _, _, max_per_key in label_stats), default=0)

    plan_schema = "map<string, struct<files int, start double, width double>>"
    plan = from_json(lit(json.dumps(plans)), plan_schema)[col(label_column)]
    file_index = pmod(xxhash64(row_hash(columns), "_bundle"), plan["files"])
    file_name = format_string(
        f"{label_column}=%s/part-%05d.parquet", label_column, "_file_no"
    )
    # Small files share a base number of tasks, and each full-sized file adds one more.
    num_tasks = rows.sparkSession.sparkContext.defaultParallelism * 3
    num_tasks += sum(row_count for _, row_count, _ in label_stats) // rows_per_file
    num_tasks = min(
        num_tasks, sum(label_plan["files"] for label_plan in plans.values()) or 1
    )
    midpoint = plan["start"] + plan["width"] * (col("_file_no") + 0.5)
    return (
        _bundle_duplicates(rows, max_copies)
        .withColumn("_file_no", file_index)
        .repartitionById(num_tasks, (midpoint * num_tasks).cast("int"))
        .withColumn("file_name", file_name)
        .sortWithinPartitions("file_name", order_by, *columns)
        .withColumn("_copy", explode(sequence(lit(1), "_copies")))
        .select("file_name", *columns)
    )


def _split_batches_by_file(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    """Split batches at file boundaries. The input must be sorted by `file_name`."""
    for batch in batches:
        names = batch.column("file_name").dictionary_encode()
        starts = np.flatnonzero(np.diff(names.indices.to_numpy(), prepend=-1)).tolist()
        for start, end in itertools.pairwise([*starts, batch.num_rows]):
            yield names[start].as_py(), batch.slice(start, end - start).drop_columns(
                "file_name"
            )


def _estimate_row_bytes(batch: pa.RecordBatch) -> np.ndarray:
    """Estimate row sizes from values only: 8 bytes per column plus string and binary lengths."""
    sizes = np.full(batch.num_rows, 8 * batch.num_columns, np.int64)
    for column in batch.columns:
        if column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
    return sizes


def _drain_to_table(batches: list[pa.RecordBatch]) -> pa.Table:
    """Drain `batches` into a contiguous table, copying one column at a time to limit memory."""
    table = pa.Table.from_batches(batches)
    batches.clear()
    for index, field in enumerate(table.schema):
        table = table.set_column(index, field, table.column(index).combine_chunks())
    return table


def _iter_row_groups(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Yield row groups filled to the row or byte limit, independent of input batch boundaries."""
    buffer, buffered_rows, buffered_bytes = [], 0, 0
    for batch in batches:
        sizes, start = _estimate_row_bytes(batch), 0
        while start < batch.num_rows:
            remaining_capacity = ORDERED_ROWS_PER_GROUP - buffered_rows
            cum_bytes = (
                buffered_bytes + sizes[start : start + remaining_capacity].cumsum()
            )
            num_rows = min(
                len(cum_bytes), int(cum_bytes.searchsorted(ORDERED_BYTES_PER_GROUP)) + 1
            )
            # Copy the rows, because a slice would keep the whole batch in memory.
            buffer.append(pa.concat_batches([batch.slice(start, num_rows)]))
            buffered_rows = buffered_rows + num_rows
            buffered_bytes = cum_bytes[num_rows - 1]
            start += num_rows
            if (
                num_rows == remaining_capacity
                or buffered_bytes >= ORDERED_BYTES_PER_GROUP
            ):
                yield _drain_to_table(buffer)
                buffered_rows = buffered_bytes = 0
    if buffer:
        yield _drain_to_table(buffer)


def encode_files(
    rows: DataFrame, folder: Location, zstd_level: int | None
) -> DataFrame:
    """Write consecutive rows with the same `file_name` to that file, using Arrow in each task.

    Spark's built-in writer generates random file names, and at level 22 it allocates over half a
    gigabyte of compression tables for every page, regardless of page size.

    No shuffle is performed. The write is lazy and runs when the result is evaluated. The result
    has each file's `file_name`, `rows`, and `checksum` (the sum of `row_checksum`).
    """
    root = str(folder)
    data_df = rows.drop("file_name")
    schema = to_arrow_schema(data_df.schema.toNullable())
    options = {
        "compression": "zstd" if zstd_level else "none",
        "compression_level": zstd_level,
    }

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, slices in itertools.groupby(
            _split_batches_by_file(batches), key=lambda pair: pair[0]
        ):
            row_count = checksum = 0
            with (
                new_file(f"{root}/{name}") as stream,
                pq.ParquetWriter(
                    stream, schema, store_schema=False, **options
                ) as writer,
            ):
                for row_group in _iter_row_groups(batch for _, batch in slices):
                    writer.write_table(row_group.select(schema.names).cast(schema))
                    row_count += row_group.num_rows
                    checksum += int(pc.sum(row_group["_checksum"]).as_py())
                    # Free this row group before the next one is buffered.
                    del row_group
                    # Arrow's allocator retains freed pages, which accumulate over a large file.
                    pa.default_memory_pool().release_unused()
            checksums = pa.array([checksum], pa.decimal128(28))
            yield pa.record_batch(
                {"file_name": [name], "rows": [row_count], "checksum": checksums}
            )

    checksum_df = rows.withColumn("_checksum", row_checksum(data_df.columns))
    return checksum_df.mapInArrow(
        write_files, "file_name string, rows bigint, checksum decimal(28)"
    )
