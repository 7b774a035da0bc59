"""Audit report on which firm most often wins each contact officer's tenders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from bidlake.operators.circles import LARGE_GROUP_THRESHOLD, compute_cooccurrences
from bidlake.operators.joins import lookup_join
from bidlake.operators.reuse import union_all
from bidlake.plans.records import Records, Source
from bidlake.sources.scratch import materialize


def _top_winner(tender_count_sql: str) -> Column:
    return expr(
        f"min(struct(-({tender_count_sql}) AS lead, other AS winner)) AS leader"
    )


def officer_winner_ties(
    spark: SparkSession, source_dir: Source, crowd: int = LARGE_GROUP_THRESHOLD
) -> DataFrame:
    """Return each officer's awarded tender count, distinct winner count and most frequent winner.

    `crowd` only affects the query plan: tenders whose officer and winner counts both exceed it are
    not exploded into officer-winner pairs unless necessary. The result is exact either way.
    """
    records = Records(spark, source_dir)
    wins = (
        records.wins("tender").dropna().selectExpr("winner AS other", "tender AS group")
    )
    winners = materialize(wins.distinct(), "tender-winners").withColumn(
        "weight", lit(1)
    )
    notices = records.unfiltered.notices("tender", "buyer", "officer").dropna()
    officers = notices.distinct().selectExpr(
        "struct(buyer, officer) AS member", "tender AS group"
    )
    awarded = lookup_join(
        officers, winners.select("group").distinct(), ["group"], "left_semi"
    )
    officers = materialize(awarded, "tender-officers")

    cooccurrences = compute_cooccurrences(officers, winners, crowd)
    tender_counts = officers.groupBy("member").agg(count("*").alias("awarded_tenders"))
    shared_stats = cooccurrences.of_circles.groupBy("circle").agg(
        count("*").alias("winners"), _top_winner("in_circle")
    )
    member_stats = cooccurrences.of_members.groupBy("member").agg(
        expr("count_if(in_circle = 0) AS winners"), _top_winner("own + in_circle")
    )
    partials = union_all(
        [
            tender_counts,
            lookup_join(cooccurrences.circles, shared_stats, ["circle"]),
            member_stats,
        ]
    )
    officer_stats = partials.groupBy("member").agg(
        F.max("awarded_tenders").alias("awarded_tenders"),
        F.sum("winners").alias("winners"),
        F.min("leader").alias("leader"),
    )
    return officer_stats.selectExpr(
        "member.*",
        "awarded_tenders",
        "winners",
        "leader.winner AS top_winner",
        "-leader.lead AS top_tenders",
        "-leader.lead / awarded_tenders AS top_share",
    )
