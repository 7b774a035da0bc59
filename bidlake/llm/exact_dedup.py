"""Exact deduplication by a distributed sort of the full texts, using only built-in expressions.

1. Sampled splitters partition the normalised texts into ranges of roughly equal size.
2. Spark's external sort orders each range by content and id, so that equal texts are adjacent.
3. A row that differs from the previous row starts a group, and holds the group's smallest id.

Splitters are compact: a text prefix, a hash of the full text, and the id. Including the id lets
a splitter fall inside a skewed duplicate group, spreading it over many tasks. The parts of such
a group are merged by a second sort of their first rows. Hashes are only used for partitioning;
equality is always checked on the full texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    col,
    concat,
    count,
    count_if,
    first,
    lag,
    last,
    lit,
    regexp_replace,
    row_number,
    rpad,
    sha2,
    spark_partition_id,
    struct,
    substring,
    when,
    xxhash64,
)

from bidlake.llm.frames import eight_bytes, settled, shuffle_partitions, text_or_empty

SAMPLES_PER_RANGE = 50

_HEAD_BYTES = 16
_CONTENT_BYTES = _HEAD_BYTES + 8
_KEY_BYTES = _CONTENT_BYTES + 16

# Matches any run of ASCII whitespace except a single space, which needs no replacement.
_IRREGULAR_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def normalise_whitespace(text: Column | str = "text") -> Column:
    """Collapse each run of ASCII whitespace to a single space. Null is treated as empty."""
    return regexp_replace(text_or_empty(text), _IRREGULAR_SPACE, " ")


def _with_range_key(documents: DataFrame) -> DataFrame:
    """Compute each document's `content` and range `key`, deterministically across task retries.

    The key ends with the input partition id, which spreads out even rows with duplicate ids.
    """
    df = documents.select(
        col("doc_id").cast("long").alias("doc_id"),
        normalise_whitespace().alias("content"),
        spark_partition_id().alias("origin"),
    )
    prefix = rpad(col("content").cast("binary"), _HEAD_BYTES, lit(b"\0"))
    parts = xxhash64("content"), col("doc_id"), col("origin")
    return df.select(
        "doc_id", "content", concat(prefix, *map(eight_bytes, parts)).alias("key")
    )


def _sample_splitters(documents: DataFrame, num_ranges: int) -> list[bytes]:
    """Sample fewer than `num_ranges` sorted keys. They affect load balance, never the result."""
    fraction = min(1.0, num_ranges * SAMPLES_PER_RANGE / max(documents.count(), 1))
    sample = _with_range_key(documents.sample(fraction, seed=0)).select("key").collect()
    keys = sorted(bytes(row.key) for row in sample)
    return sorted(
        {keys[len(keys) * i // num_ranges] for i in range(1, num_ranges) if keys}
    )


def _assign_ranges(keyed_df: DataFrame, splitters: list[bytes]) -> DataFrame:
    """Assign each row a `range` by binary search; `cut` flags groups that may span ranges."""
    packed_splitters = lit(b"".join(splitters))

    def get_splitter(index: Column, size: int = _KEY_BYTES) -> Column:
        return substring(packed_splitters, (index - 1) * _KEY_BYTES + 1, lit(size))

    def advance(low: Column, step: Column) -> Column:
        can_advance = (low + step <= len(splitters)) & (
            get_splitter(low + step) <= col("key")
        )
        return when(can_advance, low + step).otherwise(low)

    steps = array(
        *(lit(1 << bit) for bit in range(len(splitters).bit_length(), -1, -1))
    )
    df = keyed_df.withColumn("range", aggregate(steps, lit(0), advance))
    boundaries = (
        get_splitter(col("range") + offset, _CONTENT_BYTES) for offset in (0, 1)
    )
    on_boundary = substring("key", 1, _CONTENT_BYTES).isin(*boundaries)
    return df.select("range", "content", "doc_id", on_boundary.alias("cut"))


def _sorted_runs(ranged_df: DataFrame, num_ranges: int) -> DataFrame:
    """Number the runs of equal texts per range. Only a boundary run's first row keeps its text."""
    window = Window.partitionBy("range").orderBy(
        "content", col("doc_id").asc_nulls_last()
    )
    running = window.rowsBetween(Window.unboundedPreceding, 0)
    is_run_start = ~col("content").eqNullSafe(lag("content").over(window))
    runs = (
        ranged_df.repartitionById(num_ranges, "range")
        .withColumn("leads", is_run_start)
        .select(
            "doc_id",
            "range",
            "leads",
            count_if("leads").over(running).alias("run"),
            last(when(col("leads"), struct("doc_id")), True)
            .over(running)
            .alias("leader"),
            sha2("content", 256).alias("text_sha256"),
            when(col("leads") & col("cut"), col("content")).alias("cut_content"),
        )
    )
    return runs.withColumn(
        "run_size", count("*").over(Window.partitionBy("range", "run"))
    )


def _merge_boundary_runs(runs: DataFrame) -> DataFrame:
    """Merge boundary runs into groups. Returns about two rows per range, so it can be broadcast."""
    group_window = Window.partitionBy("cut_content")
    ordered_window = group_window.orderBy(col("doc_id").asc_nulls_last(), "range")
    return runs.filter(col("cut_content").isNotNull()).select(
        "range",
        "run",
        first("leader").over(ordered_window).alias("group_leader"),
        F.sum("run_size").over(group_window).alias("group_size"),
        (row_number().over(ordered_window) == 1).alias("run_leads"),
    )


def find_exact_duplicates(
    documents: DataFrame, num_ranges: int | None = None
) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each row.

    Texts are compared after `normalise_whitespace`; null and empty texts form one group. Exactly
    one row per group is `kept`, even if ids are duplicated: the one with the smallest id, nulls
    last. Empty input returns no rows, and other columns are ignored. `num_ranges` defaults to the
    session's number of shuffle partitions.
    """
    num_ranges = num_ranges or shuffle_partitions(documents.sparkSession)
    ranged_df = _assign_ranges(
        _with_range_key(documents), _sample_splitters(documents, num_ranges)
    )
    runs = settled(_sorted_runs(ranged_df, num_ranges), "runs")
    return runs.join(
        broadcast(_merge_boundary_runs(runs)), ["range", "run"], "left"
    ).selectExpr(
        "doc_id",
        "coalesce(group_leader, leader).doc_id AS keep_id",
        "coalesce(group_size, run_size) AS group_size",
        "leads AND coalesce(run_leads, true) AS kept",
        "text_sha256",
    )
