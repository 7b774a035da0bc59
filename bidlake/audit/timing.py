"""Audit reports on short bidding windows, award delays and out-of-order dates."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, expr

from bidlake.functions.times import minutes_between
from bidlake.operators.joins import as_of_join, lookup_join, lookup_join_non_null
from bidlake.operators.ordering import (
    MEDIAN,
    OrderedGroups,
    bounded_histogram,
    exact_medians,
    histogram_quantile,
)
from bidlake.operators.reuse import shared
from bidlake.plans.records import Records, Source
from bidlake.plans.specs import KEY, YEAR_LABEL
from bidlake.sources.scratch import materialize

MINUTES_PER_DAY = 24 * 60

# Maps each rule name to its timestamp columns in the expected order: (earlier, later).
NOTICE_RULES = {
    "starts_before_published": ("published_at", "bids_start_at"),
    "ends_before_start": ("bids_start_at", "bids_end_at"),
    "opened_before_end": ("bids_end_at", "bids_opened_at"),
}


def short_bid_windows(
    spark: SparkSession, source_dir: Source, days: int = 7
) -> DataFrame:
    """Find tenders closing under `days` days after publication, with the buyer's median window."""
    columns = (KEY, "tender_id", "buyer", "state")
    notices = Records(spark, source_dir).notices(
        *columns, "published_at", "bids_end_at"
    )
    minutes = minutes_between("published_at", "bids_end_at").alias("window_minutes")
    windows = materialize(
        notices.select(*columns, minutes).filter("window_minutes >= 0"), "windows"
    )
    medians = exact_medians(
        windows.filter("buyer IS NOT NULL"), ["buyer"], "window_minutes"
    )
    short_windows = windows.filter(col("window_minutes") < days * MINUTES_PER_DAY)
    buyer_medians = medians.selectExpr("buyer", "median AS buyer_median_minutes")
    return lookup_join_non_null(short_windows, buyer_medians, ["buyer"])


def award_delays(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Summarize days from bid closing to award by state and year, with exact percentiles.

    Percentiles are computed from a histogram of whole days, so its size is bounded by the date
    range.
    """
    group_cols = ["state", YEAR_LABEL]
    listings = Records(spark, source_dir).award_listings(
        *group_cols, "closing_day", "award_day"
    )
    delays = listings.select(
        *group_cols, datediff("award_day", "closing_day").alias("delay")
    )
    histogram = bounded_histogram(
        delays.filter("delay IS NOT NULL"), group_cols, "delay"
    )
    return histogram.groupBy(*group_cols).agg(
        F.sum("count").alias("listings"),
        expr("sum(IF(delay < 0, count, 0)) AS negative_delays"),
        expr("sum(delay * count) / sum(count) AS mean_days"),
        histogram_quantile("delay", MEDIAN).alias("median_days"),
        histogram_quantile("delay", Fraction(9, 10)).alias("p90_days"),
        F.max("delay").alias("max_days"),
    )


def date_order_violations(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Find notices with out-of-order timestamps and awards signed before bidding ended."""
    records = Records(spark, source_dir)
    timestamp_cols = dict.fromkeys(
        name for pair in NOTICE_RULES.values() for name in pair
    )
    notices = shared(records.notices(KEY, "tender_id", *timestamp_cols), KEY)
    gaps = [
        minutes_between(end, start).alias(rule)
        for rule, (start, end) in NOTICE_RULES.items()
    ]
    notice_checks = notices.unpivot(
        [KEY, "tender_id"], gaps, "rule_name", "minutes_early"
    )

    if records.unfiltered is not records:
        notices = records.unfiltered.notices("tender_id", "bids_end_at")
    deadlines = notices.filter("tender_id <> ''").groupBy("tender_id")
    deadlines = deadlines.agg(F.min("bids_end_at").cast("date").alias("bids_end_day"))
    awards = records.awards(KEY, "tender_id", "contract_day").dropna()
    award_checks = lookup_join(awards, deadlines, ["tender_id"], "inner").selectExpr(
        KEY,
        "tender_id",
        "'awarded_before_end' AS rule_name",
        f"datediff(bids_end_day, contract_day) * {MINUTES_PER_DAY}L AS minutes_early",
    )
    violations = notice_checks.unionByName(award_checks).filter("minutes_early > 0")
    return violations.select("rule_name", KEY, "tender_id", "minutes_early")


def retendered_notices(
    spark: SparkSession, source_dir: Source, within_days: int = 365
) -> DataFrame:
    """Find tenders reissued within `within_days` with the same buyer and title but a new ID."""
    keys = ["buyer", "title_key"]
    listings = Records(spark, source_dir).tender_listings(
        *keys, "tender", "published_day"
    )
    tenders = (
        listings.dropna()
        .groupBy(*keys, "tender")
        .agg(F.min("published_day").alias("day"))
    )
    ordered_tenders = OrderedGroups.of(tenders, keys, ["day", "tender"]).numbered()
    with_gaps = ordered_tenders.selectExpr(
        *keys,
        "tender AS tender_id",
        "day AS published_day",
        "previous.tender AS previous_tender_id",
        "datediff(day, previous.day) AS gap_days",
        "position AS call_no",
    )
    return with_gaps.filter(col("gap_days") <= within_days)


def award_notice_as_of(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Join each award, by buyer and reference, to the latest notice as of its contract day.

    Buyers reuse reference numbers, so an as-of join is needed to pick the right notice. The ratio
    of the notice's deposit to the contract value reveals awards far larger than what was tendered.
    """
    records = Records(spark, source_dir)
    join_keys = ["buyer", "buyer_ref"]
    notices = records.unfiltered.notices(
        *join_keys, "published_at", KEY, "emd_amount"
    ).selectExpr(
        *join_keys,
        "date(published_at) AS day",
        f"struct(published_at, {KEY}, emd_amount) AS notice",
    )
    awards = records.awards(KEY, *join_keys, "contract_day", "value")
    awards = shared(awards.withColumnRenamed("contract_day", "day"), KEY)
    return as_of_join(awards, notices, join_keys, "day", "notice").selectExpr(
        KEY,
        f"notice.{KEY} AS notice_id",
        "datediff(day, date(notice.published_at)) AS days_since_notice",
        "notice.emd_amount",
        "value AS award_value",
        "notice.emd_amount / value AS emd_ratio",
    )
