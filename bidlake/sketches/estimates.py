"""Single-pass, bounded-memory estimates of distinct firms, value percentiles and frequent winners.

Each task produces a sketch of tens of kilobytes per group, and a large scan has a million tasks.
Sketches are therefore merged in two stages: first within salt buckets, then across them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    map_from_arrays,
    spark_partition_id,
)

from bidlake.plans.records import Records, Source
from bidlake.plans.specs import YEAR_LABEL
from bidlake.sources.locations import PathLike
from bidlake.sources.scratch import materialize

# 2^14 registers take at most 16 kB and give a standard error of 0.8%.
HLL_REGISTER_BITS = 14
# A KLL sketch of this size has a rank error below 0.15% with 99% confidence.
KLL_SIZE = 2_000
# With m counters, the error in each count is at most 3.5 / m of total wins.
FREQUENT_COUNTERS = 10_000
SALT_BUCKETS = 256


def _partition_salt() -> Column:
    return (spark_partition_id() % SALT_BUCKETS).alias("lane")


def winner_sketches(
    spark: SparkSession, source_dir: Source, target: PathLike | None = None
) -> DataFrame:
    """Materialize the award count and a HyperLogLog sketch of winners per state and year."""
    wins_df = Records(spark, source_dir).wins("state", YEAR_LABEL)
    partial_df = wins_df.groupBy("state", YEAR_LABEL, _partition_salt()).agg(
        expr("count_if(winner_no = 0) AS awards"),
        hll_sketch_agg("winner", HLL_REGISTER_BITS).alias("winners"),
    )
    sketches_df = partial_df.groupBy("state", YEAR_LABEL).agg(
        F.sum("awards").alias("awards"), hll_union_agg("winners").alias("winners")
    )
    return materialize(sketches_df, "winner-sketches", target)


def roll_up_winners(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct winners per state and year, per state, and overall, from sketches alone."""
    merged_df = sketches_df.rollup("state", YEAR_LABEL).agg(
        expr(
            "elt(int(bit_count(grouping_id())) + 1, 'state_year', 'state', 'all') AS grain"
        ),
        F.sum("awards").alias("awards"),
        hll_sketch_estimate(hll_union_agg("winners")).alias("approx_winners"),
    )
    return merged_df.select("grain", "state", YEAR_LABEL, "awards", "approx_winners")


def approx_distinct_winners(
    spark: SparkSession, source_dir: Source, target: PathLike | None = None
) -> DataFrame:
    """Estimate the number of distinct winning firms per state and year, per state, and overall."""
    return roll_up_winners(winner_sketches(spark, source_dir, target))


def approx_value_quantiles(
    spark: SparkSession,
    source_dir: Source,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
) -> DataFrame:
    """Estimate contract value percentiles per state without sorting. Min and max are exact."""
    awards_df = (
        Records(spark, source_dir).awards("state", "value").filter("value IS NOT NULL")
    )
    partial_df = awards_df.groupBy("state", _partition_salt()).agg(
        count("*").alias("awards"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        kll_sketch_agg_double("value", KLL_SIZE).alias("sketch"),
    )
    ranks = lit([percentile / 100 for percentile in percentiles])
    state_stats_df = partial_df.groupBy("state").agg(
        F.sum("awards").alias("awards"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        kll_sketch_get_quantile_double(kll_merge_agg_double("sketch"), ranks).alias(
            "values"
        ),
    )
    estimates = explode(map_from_arrays(lit(list(percentiles)), "values"))
    return state_stats_df.select(
        "*", estimates.alias("percentile", "approx_value")
    ).select("state", "percentile", "awards", "min_value", "max_value", "approx_value")


def approx_frequent_winners(
    spark: SparkSession, source_dir: Source, min_share: float = 0.005
) -> DataFrame:
    """Return all firms with at least `min_share` of total wins, and possibly some just below it."""
    threshold = min_share - 3.5 / FREQUENT_COUNTERS
    if threshold < min_share / 2:
        raise ValueError(
            f"a share of {min_share} is too small for {FREQUENT_COUNTERS} counters"
        )
    wins_df = Records(spark, source_dir).wins()
    partial_df = wins_df.groupBy(_partition_salt()).agg(
        expr(f"approx_top_k_accumulate(winner, {FREQUENT_COUNTERS}) AS sketch"),
        count("*").alias("wins"),
    )
    merge_expr = f"approx_top_k_combine(sketch, {FREQUENT_COUNTERS})"
    # Group by a constant so empty input yields no rows; an empty sketch cannot be read.
    top_k_df = partial_df.groupBy(lit(True)).agg(
        expr(f"approx_top_k_estimate({merge_expr}, {math.ceil(1 / threshold)}) AS top"),
        F.sum("wins").alias("total_wins"),
    )
    counts_df = top_k_df.selectExpr(
        "inline(top) AS (winner, approx_wins)", "total_wins"
    )
    return counts_df.filter(col("approx_wins") >= col("total_wins") * threshold)
