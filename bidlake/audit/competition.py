"""Audit reports that detect weak competition in a buyer's tenders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    desc,
    expr,
    lead,
    least,
    ln,
    nullifzero,
    signum,
    sqrt,
    zeroifnull,
)

from bidlake.operators.joins import lookup_join
from bidlake.operators.ordering import OrderedGroups, first_per_group
from bidlake.operators.reuse import shared
from bidlake.plans.records import Records, Source
from bidlake.plans.specs import KEY
from bidlake.sources.scratch import materialize


def single_bid_rates(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Compute each buyer's single-bid award rate alongside the overall rate.

    Buyers are ranked by single-bid award count. Ranks are computed from a histogram of the counts,
    which has at most sqrt(2n) + 1 rows for n awards, regardless of the number of buyers.
    """
    awards = Records(spark, source_dir).awards("buyer", "bids", "value")
    valid_awards = awards.dropna(subset=["buyer", "bids"])
    buyer_stats = valid_awards.groupBy("buyer").agg(
        F.count("*").alias("awards"),
        expr("count_if(bids = 1) AS single_bid_awards"),
        expr("sum(value) FILTER (WHERE bids = 1) AS single_bid_value"),
    )
    buyer_stats = shared(buyer_stats, "buyer")
    histogram = buyer_stats.groupBy("single_bid_awards").agg(
        F.count("*").alias("buyers"), F.sum("awards").alias("awards")
    )
    rank_window = Window.orderBy(desc("single_bid_awards"))
    global_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_single_bids = F.sum(expr("single_bid_awards * buyers")).over(global_window)
    ranks = histogram.select(
        "single_bid_awards",
        (total_single_bids / F.sum("awards").over(global_window)).alias("overall_rate"),
        (F.sum("buyers").over(rank_window) - col("buyers") + 1).alias("buyer_rank"),
    )
    return lookup_join(buyer_stats, ranks, ["single_bid_awards"]).selectExpr(
        "buyer",
        "awards",
        "single_bid_awards",
        "single_bid_awards / awards AS single_bid_rate",
        "single_bid_value",
        "overall_rate",
        "buyer_rank",
    )


def buyer_concentration(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Compute the top firms' share of spend and the Herfindahl index (HHI) for each buyer."""
    wins = Records(spark, source_dir).wins("buyer", "value").dropna()
    spend_by_firm = wins.groupBy("buyer", "winner").agg(
        expr("count_if(winner_no = 0) AS awards"),
        expr("sum(value / winner_count) AS money"),
    )
    spend_by_firm = shared(spend_by_firm, "buyer", "winner")
    buyer_stats = spend_by_firm.groupBy("buyer").agg(
        F.sum("awards").alias("awards"),
        F.count("*").alias("winners"),
        F.sum("money").alias("total_value"),
        F.max("money").alias("top_money"),
        expr("sum(money * money) AS squared_money"),
    )
    top_three = first_per_group(spend_by_firm, ["buyer"], [desc("money")], 3)
    top_three = top_three.groupBy("buyer").agg(F.sum("money").alias("top3_money"))
    return buyer_stats.join(top_three, "buyer").selectExpr(
        "buyer",
        "awards",
        "winners",
        "total_value",
        "top_money / total_value AS top_share",
        "least(top3_money / total_value, 1) AS top3_share",
        "least(squared_money / total_value / total_value, 1) AS hhi",
    )


def repeat_winner_streaks(
    spark: SparkSession, source_dir: Source, min_awards: int = 3
) -> DataFrame:
    """Find runs of a buyer's consecutive awards, by contract day, with the same sole winner."""
    required = ["buyer", "contract_day", "sole_winner"]
    awards = (
        Records(spark, source_dir)
        .awards(KEY, *required, "value")
        .dropna(subset=required)
    )
    award_rows = awards.selectExpr(
        "buyer",
        "sole_winner AS winner",
        f"struct(contract_day, {KEY}) AS first_award",
        "contract_day AS last_day",
        "1L AS awards",
        "value AS total_value",
    )
    ordered_awards = OrderedGroups.of(
        shared(award_rows, "first_award"), ["buyer"], ["first_award"]
    )
    aggregations = {"last_day": F.max, "awards": F.sum, "total_value": F.sum}
    streaks = ordered_awards.runs(
        ["winner"], aggregations, having=f"awards >= {min_awards}"
    )
    return streaks.rows.selectExpr(
        f"first_award.{KEY} AS first_id",
        "buyer",
        "winner",
        "first_award.contract_day AS first_day",
        "last_day",
        "awards",
        "total_value",
    )


def _with_expected_handovers(pairs: DataFrame) -> DataFrame:
    """Add the expected handover count under a random ordering of awards, and a `score`.

    The score is the signed square root of the count's deviance, scaled to its exact variance under
    random ordering. It can be interpreted like a z-score, even when the expected count is small.
    """
    a, b, n = (
        col(name).cast("double") for name in ("awards_a", "awards_b", "buyer_awards")
    )
    observed = col("a_to_b") + col("b_to_a")
    expected = 2 * a * b / n
    dispersion = 1 - expected + (a + b - 2 + 2 * (a - 1) * (b - 1)) / (n - 1)
    deviance = 2 * (observed * ln(observed / expected) - observed + expected)
    score = signum(observed - expected) * sqrt(F.abs(deviance) / nullifzero(dispersion))
    return pairs.withColumns(
        {"expected_handovers": expected, "score": zeroifnull(score)}
    )


def winner_rotation(
    spark: SparkSession, source_dir: Source, min_turns: int = 2, min_score: float = 4.0
) -> DataFrame:
    """Find pairs of firms that alternate winning a buyer's awards more than expected by chance.

    This suggests collusive bid rotation. A handover is a change of winner between consecutive
    awards. Pairs with at least `min_turns` handovers in each direction are returned by descending
    `score`, and `flagged` if it is at least `min_score`. `handover_share` is the pair's share of
    all transitions between the buyer's consecutive awards.
    """
    awards = Records(spark, source_dir).pooled_awards(
        "buyer", "contract_day", KEY, "sole_winner"
    )
    awards = materialize(awards.dropna(), "sole-awards")
    ordered_awards = OrderedGroups.of(
        awards, ["buyer"], ["contract_day", KEY, "table_name"]
    )
    transitions = ordered_awards.numbered(carry=["sole_winner"]).selectExpr(
        "buyer", "group_size", "previous.sole_winner AS giver", "sole_winner AS taker"
    )
    firms = (
        expr("least(giver, taker) AS firm_a"),
        expr("greatest(giver, taker) AS firm_b"),
    )
    pairs = transitions.filter("giver <> taker").groupBy("buyer", *firms)
    pairs = pairs.agg(
        expr("count_if(giver < taker) AS a_to_b"),
        expr("count_if(giver > taker) AS b_to_a"),
        expr("count(*) / (max(group_size) - 1) AS handover_share"),
        F.max("group_size").alias("buyer_awards"),
    ).filter(least("a_to_b", "b_to_a") >= min_turns)
    win_counts = awards.groupBy("buyer", "sole_winner").count()
    for firm, count in (("firm_a", "awards_a"), ("firm_b", "awards_b")):
        pairs = lookup_join(
            pairs, win_counts.toDF("buyer", firm, count), ["buyer", firm], "inner"
        )
    scored = _with_expected_handovers(pairs).withColumn(
        "flagged", col("score") >= min_score
    )
    return scored.orderBy(desc("score"), "buyer", "firm_a", "firm_b")


def bidder_peak_workload(
    spark: SparkSession, source_dir: Source, max_period_days: int = 3650
) -> DataFrame:
    """Compute each firm's peak number of concurrent contracts to identify overloaded firms.

    Start and end events are pre-aggregated by firm and day, so the running sum processes at most
    one row per day in each window partition.
    """
    wins = Records(spark, source_dir).wins("contract_day", "completion_period_days")
    contracts = wins.dropna().filter(
        col("completion_period_days").between(1, max_period_days)
    )
    events = contracts.selectExpr(
        "winner",
        "stack(2, contract_day, 1, contract_day + completion_period_days, -1) AS (day, change)",
    )
    daily_changes = events.groupBy("winner", "day").agg(
        F.sum("change").alias("change"), expr("count_if(change = 1) AS started")
    )
    winner_window = Window.partitionBy("winner").orderBy("day")
    workload = daily_changes.withColumns(
        {
            "running": F.sum("change").over(winner_window),
            "lasts": datediff(lead("day").over(winner_window), "day"),
        }
    )
    return workload.groupBy("winner").agg(
        F.sum("started").alias("contracts"),
        F.max("running").alias("peak_contracts"),
        expr("min_by(day, struct(-running, day)) AS peak_day"),
        expr("sum(lasts) FILTER (WHERE running > 0) AS busy_days"),
    )
