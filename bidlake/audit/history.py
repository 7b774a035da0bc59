"""Tender version history derived from repeated scrapes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, every, expr

from bidlake.functions.text import normal_form
from bidlake.functions.times import minutes_between, scrape_time, sound_time
from bidlake.operators.joins import lookup_join
from bidlake.operators.ordering import OrderedGroups
from bidlake.operators.reuse import with_pushdown_barrier, union_all
from bidlake.plans.records import Records, Source
from bidlake.plans.specs import KEY, TENDERS
from bidlake.sources.locations import PathLike
from bidlake.sources.scrape import Scrape
from bidlake.sources.scratch import materialize


def _deduplicate_scrapes(scrape: Scrape) -> DataFrame:
    """Deduplicate by key and scrape time, keeping the row with the highest `arrival_no`."""
    snapshots = union_all(
        [scrape.kept(TENDERS.name), scrape.kept("tender_rescrapes")]
    ).select(
        KEY,
        "arrival_no",
        scrape_time("scraped_at").alias("seen_at"),
        normal_form("status").alias("status"),
        sound_time("bid_submission_closing_date").alias("closes_at"),
    )
    grouped = (
        with_pushdown_barrier(snapshots)
        .filter("seen_at IS NOT NULL")
        .groupBy(KEY, "seen_at")
    )
    latest = grouped.agg(expr("max(struct(arrival_no, status, closes_at)) AS seen"))
    return latest.selectExpr(
        KEY, "seen_at", "seen.status", "seen.closes_at", "1L AS visits"
    )


def tender_change_history(
    spark: SparkSession, source_dir: PathLike, target: PathLike | None = None
) -> DataFrame:
    """Build an SCD Type 2 history with one row per version of a tender's status and deadline.

    `deadline_shift_minutes` is positive for extended deadlines and negative for shortened ones.
    The history is written as a table to the new directory `target`.
    """
    scrapes = OrderedGroups.of(
        _deduplicate_scrapes(Scrape(spark, source_dir)), [KEY], ["seen_at"]
    )
    versions = scrapes.runs(["status", "closes_at"], {"visits": F.sum}).numbered(
        carry=["closes_at"]
    )
    history = versions.select(
        KEY,
        col("position").cast("int").alias("version_no"),
        "status",
        "closes_at",
        col("seen_at").alias("valid_from"),
        col("following.seen_at").alias("valid_to"),
        "visits",
        minutes_between("previous.closes_at", "closes_at").alias(
            "deadline_shift_minutes"
        ),
    )
    return materialize(history, "history", target)


def awards_of_cancelled_tenders(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Find awards for tenders whose listings are all marked as cancelled.

    Either the portal's status is wrong, or funds were committed without an active tender.
    """
    records = Records(spark, source_dir)
    listings = records.unfiltered.tender_listings("tender", "status").filter(
        "tender IS NOT NULL"
    )
    tenders = listings.groupBy("tender").agg(
        count("*").alias("listings"),
        every(normal_form("status").eqNullSafe("CANCELLED")).alias("cancelled"),
    )
    awards = records.awards(KEY, "tender", "buyer", "contract_day", "value").dropna(
        subset="tender"
    )
    return lookup_join(
        awards, tenders.filter("cancelled"), ["tender"], "inner"
    ).selectExpr(
        KEY,
        "tender AS tender_id",
        "buyer",
        "contract_day",
        "value AS award_value",
        "listings",
    )
