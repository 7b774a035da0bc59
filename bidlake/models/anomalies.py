"""Rank all awards by a combined anomaly score for price, timing, competition and winner.

Each feature in `TRAITS` is an integer where higher values warrant more audit attention. Its
surprisal is -ln of the fraction of awards with at least that value, so a value reached by 1% of
awards adds 4.6, and a null adds nothing. The score is the sum of the surprisals, as in Li et al.,
"ECOD: Unsupervised Outlier Detection Using Empirical Cumulative Distribution Functions" (2022). It
needs no labels or tuning, and the per-feature contributions explain each award's rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from bidlake.operators.joins import lookup_join, lookup_join_non_null
from bidlake.operators.ordering import (
    MEDIAN,
    OrderedGroups,
    bounded_histogram,
    histogram_quantile,
)
from bidlake.plans.records import Records, Source
from bidlake.plans.specs import KEY
from bidlake.sources.scratch import materialize

# Smoothing prior: assume each buyer made this many extra awards to other firms, so that a firm that
# won two awards out of two does not outrank one that won ninety out of a hundred.
PRIOR_AWARDS = 5

TRAITS = {
    "price": "abs(magnitude - usual_magnitude)",
    "bidding_time": "-datediff(bids_end_day, published_day)",
    "deciding_time": "-datediff(contract_day, bids_end_day)",
    "competition": "-floor(4 * log2(bids))",
    "winner": f"100 * (firm_awards - 1) DIV (buyer_awards + {PRIOR_AWARDS})",
}


def _enrich_awards(records: Records) -> DataFrame:
    """Join awards with tender dates, the buyer's median magnitude, and buyer and winner counts."""
    awards = records.awards(
        KEY, "tender", "buyer", "sole_winner", "contract_day", "value", "bids"
    )
    # Use four log-scale buckets per doubling; fewer than 9,000 cover the range of a double.
    magnitude = F.expr("try_cast(floor(4 * log2(value)) AS INT)")
    awards = materialize(awards.withColumn("magnitude", magnitude), "awards")

    notices = records.unfiltered.notices("tender", "published_day", "bids_end_at")
    tender_dates = notices.groupBy("tender").agg(
        F.min("published_day").alias("published_day"),
        F.max("bids_end_at").cast("date").alias("bids_end_day"),
    )
    magnitudes = awards.select("buyer", "magnitude").dropna()
    histogram = bounded_histogram(magnitudes, ["buyer"], "magnitude")
    buyer_medians = histogram.groupBy("buyer").agg(
        histogram_quantile("magnitude", MEDIAN).alias("usual_magnitude")
    )
    buyer_winner_pairs = awards.select("buyer", "sole_winner").dropna()
    buyer_counts = buyer_winner_pairs.groupBy("buyer").agg(
        count("*").alias("buyer_awards")
    )
    firm_counts = buyer_winner_pairs.groupBy("buyer", "sole_winner").agg(
        count("*").alias("firm_awards")
    )

    awards = lookup_join_non_null(
        lookup_join_non_null(awards, tender_dates, ["tender"]), buyer_medians, ["buyer"]
    )
    return lookup_join_non_null(
        awards,
        lookup_join(firm_counts, buyer_counts, ["buyer"]),
        ["buyer", "sole_winner"],
    )


def _with_surprisal_scores(awards: DataFrame) -> DataFrame:
    feature_values = awards.unpivot([], list(TRAITS), "trait", "level").dropna()
    surprisals = bounded_histogram(feature_values, ["trait"], "level").selectExpr(
        "trait", "level", "ln(group_size / (group_size - position + count)) AS surprise"
    )
    surprisals = materialize(surprisals, "rarity")
    for feature in TRAITS:
        feature_surprisals = surprisals.filter(col("trait") == feature)
        lookup_df = feature_surprisals.selectExpr(
            f"level AS {feature}", f"surprise AS {feature}_surprise"
        )
        awards = lookup_join(awards, lookup_df, [feature]).drop(feature)
    return awards.fillna(0.0, [f"{feature}_surprise" for feature in TRAITS])


def award_anomaly_ranking(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Return every award with its score, one-based rank, feature surprisals and top contributor."""
    output_cols = (
        KEY,
        "buyer",
        "sole_winner",
        "contract_day",
        "value AS award_value",
        "bids",
    )
    feature_exprs = (f"bigint({expr}) AS {feature}" for feature, expr in TRAITS.items())
    awards = _enrich_awards(Records(spark, source_dir)).selectExpr(
        *output_cols, *feature_exprs
    )
    awards = _with_surprisal_scores(materialize(awards, "traits"))

    score_expr = " + ".join(f"{feature}_surprise" for feature in TRAITS)
    reason_structs = ", ".join(
        f"struct({feature}_surprise AS size, '{feature}' AS name)" for feature in TRAITS
    )
    scored_df = awards.selectExpr(
        "*",
        f"round({score_expr}, 6) AS anomaly_score",
        f"IF({score_expr} > 0, greatest({reason_structs}).name, NULL) AS main_reason",
    )
    ranking_input = scored_df.selectExpr(
        "*", "'all' AS worklist", "-anomaly_score AS usualness"
    )
    ranked_df = OrderedGroups.of(
        ranking_input, ["worklist"], ["usualness", KEY]
    ).numbered()
    return ranked_df.select(col("position").alias("anomaly_rank"), *scored_df.columns)
