"""Ordered window operations on groups that may be far too large for one task.

A plain window puts a whole group into one task. Here the rows are first range-partitioned by the
group and sort keys into slices, so a large group spans as many slices as its size requires.
Windows then run within each slice, and only the data at slice boundaries is merged.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lag,
    lead,
    spark_partition_id,
    struct,
    zeroifnull,
)

from bidlake.operators.joins import lookup_join
from bidlake.sources.scratch import materialize

MEDIAN = Fraction(1, 2)

_SLICE = "_slice"


def first_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with their 1-based row number in `place`.

    Spark also applies limits of up to 1,000 before the shuffle, so a group's task receives at
    most that many rows from each upstream task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= limit)


def _repartition_by_slice(df: DataFrame) -> DataFrame:
    """Partition directly by slice ID, as hashing can put several large slices in one task."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionById(num_partitions, _SLICE)


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by `keys` and sorted by `order`, which must be unique within a group."""

    _sliced: DataFrame
    keys: Sequence[str]
    order: Sequence[str]

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Range-partition `df` into slices. Spark reads it twice, so it should follow a shuffle."""
        sliced_df = df.repartitionByRange(*keys, *order).withColumn(
            _SLICE, spark_partition_id()
        )
        return cls(sliced_df, keys, order)

    @property
    def rows(self) -> DataFrame:
        return self._sliced.drop(_SLICE)

    def runs(
        self,
        compare_cols: Sequence[str],
        measures: Mapping[str, Callable[[str], Column]],
        having: str = "true",
    ) -> OrderedGroups:
        """Collapse each run of consecutive rows with equal `compare_cols` (null-safe).

        `measures` maps the other columns to their aggregate: `min`, `max` or `sum`. A run takes
        the minimum of each sort column, so sort by a single column or struct. Only runs that
        satisfy the `having` condition are kept.
        """
        measures = {**dict.fromkeys(self.order, F.min), **measures}
        agg_exprs = [agg_func(name).alias(name) for name, agg_func in measures.items()]
        run_key = struct(*compare_cols)

        slice_window = Window.partitionBy(*self.keys, _SLICE).orderBy(*self.order)
        boundary_flags = {
            "_starts": ~run_key.eqNullSafe(lag(run_key).over(slice_window)),
            "_is_last": lead(_SLICE).over(slice_window).isNull(),
        }
        segments = (
            _repartition_by_slice(self._sliced)
            .withColumns(boundary_flags)
            .withColumn("_piece", count_if("_starts").over(slice_window))
            .groupBy(*self.keys, _SLICE, "_piece", *compare_cols)
            .agg(F.max("_is_last").alias("_is_last"), *agg_exprs)
        )

        # Only a slice's first and last segments can continue in another slice; the rest are
        # complete runs.
        segments = segments.withColumn(
            "_apart", expr(f"IF(_piece = 1 OR _is_last, NULL, {_SLICE})")
        )
        segments = segments.filter(f"_apart IS NULL OR ({having})")
        merge_window = Window.partitionBy(*self.keys, "_apart").orderBy(
            _SLICE, "_piece"
        )
        continues_run = (col("_piece") == 1) & run_key.eqNullSafe(
            lag(run_key).over(merge_window)
        )
        runs = (
            segments.withColumn("_starts", ~continues_run)
            .withColumn("_run", count_if("_starts").over(merge_window))
            .groupBy(*self.keys, "_apart", "_run", *compare_cols)
            .agg(F.min(_SLICE).alias(_SLICE), *agg_exprs)
        )
        return OrderedGroups(
            runs.filter(having).drop("_apart", "_run"), self.keys, self.order
        )

    def numbered(self, weight: str = "1", carry: Sequence[str] = ()) -> DataFrame:
        """Add each row's position, group size and lag/lead values within its group.

        `position` is the running sum of `weight` including the current row, and `group_size` is
        the group total. `previous` and `following` are structs of the adjacent rows' sort and
        `carry` columns, and are null at the group's boundaries.
        """
        # Materialize so that both passes below see the same slices.
        df = materialize(self._sliced, "slices")
        row_weight = expr(weight)
        payload = struct(*self.order, *carry)
        slice_window = Window.partitionBy(*self.keys, _SLICE).orderBy(*self.order)
        running_window = slice_window.rowsBetween(Window.unboundedPreceding, 0)
        full_window = slice_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        boundary_stats = broadcast(self._borders(df, row_weight, payload))
        return lookup_join(
            _repartition_by_slice(df), boundary_stats, [*self.keys, _SLICE]
        ).select(
            *self.rows.columns,
            (F.sum(row_weight).over(running_window) + zeroifnull("_before")).alias(
                "position"
            ),
            coalesce("_total", F.sum(row_weight).over(full_window)).alias("group_size"),
            coalesce(lag(payload).over(slice_window), "_previous").alias("previous"),
            coalesce(lead(payload).over(slice_window), "_following").alias("following"),
        )

    def _borders(self, df: DataFrame, row_weight: Column, payload: Column) -> DataFrame:
        """Compute offsets, totals and adjacent rows for the groups at slice boundaries.

        Only a slice's first and last groups can span other slices, so there are at most two rows
        per shuffle partition, few enough to broadcast.
        """
        group_key = struct(*self.keys)
        bounds = df.groupBy(_SLICE).agg(
            F.min(group_key).alias("_low"), F.max(group_key).alias("_high")
        )
        partial_aggs = (
            df.join(broadcast(bounds), _SLICE)
            .filter((group_key == col("_low")) | (group_key == col("_high")))
            .groupBy(*self.keys, _SLICE)
            .agg(
                F.sum(row_weight).alias("_size"),
                F.min(payload).alias("_head"),
                F.max(payload).alias("_tail"),
            )
        )
        group_window = Window.partitionBy(*self.keys).orderBy(_SLICE)
        full_window = group_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return partial_aggs.select(
            *self.keys,
            _SLICE,
            (F.sum("_size").over(group_window) - col("_size")).alias("_before"),
            F.sum("_size").over(full_window).alias("_total"),
            lag("_tail").over(group_window).alias("_previous"),
            lead("_head").over(group_window).alias("_following"),
        )


def bounded_histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's distinct values with `count`, cumulative `position` and `group_size`.

    Intended for columns with at most a few thousand distinct values, such as dates. A plain
    window over the histogram is then safe regardless of group size.
    """
    group_window = Window.partitionBy(*keys)
    histogram = df.groupBy(*keys, value_col).count()
    return histogram.withColumns(
        {
            "position": F.sum("count").over(group_window.orderBy(value_col)),
            "group_size": F.sum("count").over(group_window),
        }
    )


def histogram_quantile(value_col: str, quantile: Fraction) -> Column:
    """Aggregate a cumulative histogram to the value at rank ceil(quantile * n), uninterpolated."""
    rank_condition = (
        f"position * {quantile.denominator} >= group_size * {quantile.numerator}"
    )
    return expr(f"min({value_col}) FILTER (WHERE {rank_condition})")


def exact_medians(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's `group_size` and exact lower `median`. Values must not be null."""
    histogram = df.groupBy(*keys, value_col).agg(count("*").alias("_rows"))
    cumulative_df = OrderedGroups.of(histogram, keys, [value_col]).numbered(
        weight="_rows"
    )
    is_median = "2 * position >= group_size AND 2 * (position - _rows) < group_size"
    return cumulative_df.filter(is_median).selectExpr(
        *keys, "group_size", f"{value_col} AS median"
    )
