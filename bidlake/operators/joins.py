"""Joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, when


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to a `lookup_df` that has few rows per key, using null-safe equality.

    Adaptive query execution splits a skewed partition only if both sides come directly from a
    shuffle and nothing downstream relies on the join's partitioning. A plain join with an aggregate
    on the same key meets neither condition. Null-safe keys are hashed differently from grouping
    keys, which gives the join its own shuffles. Spark still broadcasts a side that is small
    enough.
    """
    aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), join_condition, how).drop(
        *aliases.values()
    )


def lookup_join_non_null(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Perform a left `lookup_join` in which null keys never match.

    Null is often the most frequent key, so those rows are salted with a row hash to avoid skew.
    """
    has_null_key = " OR ".join(f"{key} IS NULL" for key in keys)
    salt = when(expr(has_null_key), F.hash(*df.columns)).otherwise(F.hash(*keys))
    non_null_lookup = lookup_df.dropna(subset=list(keys)).withColumn(
        "_slot", F.hash(*keys)
    )
    return lookup_join(
        df.withColumn("_slot", salt), non_null_lookup, [*keys, "_slot"]
    ).drop("_slot")


def as_of_join(
    df: DataFrame, events: DataFrame, keys: Sequence[str], date_col: str, event_col: str
) -> DataFrame:
    """Join each row to the latest event for its key on or before its date.

    `events` has the keys, `date_col` and the struct `event_col`, which must sort by time first.
    Both sides are aggregated to one row per key and day before sorting, so a window partition is
    bounded by the number of days, regardless of row and event counts. `df` is read twice.
    """
    combined = events.unionByName(df.select(*keys, date_col), allowMissingColumns=True)
    daily = (
        combined.dropna(subset=[*keys, date_col])
        .groupBy(*keys, date_col)
        .agg(F.max(event_col).alias(event_col))
    )
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    timeline = daily.withColumn(
        event_col, F.max(event_col).over(running_window)
    ).filter(f"{event_col} IS NOT NULL")
    return lookup_join_non_null(df, timeline, [*keys, date_col])
