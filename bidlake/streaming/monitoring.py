"""Monitor a running scrape for page quality, missing detail pages, and outages.

These jobs do not use watermarks, because rows can arrive days late and must still be counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from bidlake.functions.text import empty_to_null
from bidlake.functions.times import UNPARSED, floor_to_minutes, scrape_time
from bidlake.operators.joins import lookup_join
from bidlake.operators.reuse import with_pushdown_barrier, shared, union_all
from bidlake.plans.conversion import MEMBERS, convert_rows
from bidlake.plans.specs import KEY, TENDER_DETAILS, TENDERS, YEAR_LABEL
from bidlake.sources.locations import PathLike
from bidlake.streaming.jobs import MergingJob


class HourlyPageQuality(MergingJob):
    """Count total, malformed, undated and state-tagged tender pages per scrape hour."""

    reads = (TENDER_DETAILS.name,)
    schema = (
        "hour_start timestamp_ntz, pages bigint, bad_json bigint, unparsed bigint,"
        " with_state bigint, state_fraction double"
    )

    def rows_of(self, batch_df: DataFrame) -> DataFrame:
        columns = ("scraped_at_parsed", MEMBERS, YEAR_LABEL, "state")
        pages = convert_rows(batch_df, TENDER_DETAILS, self.dictionary, columns)
        pages = pages.withColumn(
            "hour_start", floor_to_minutes(col("scraped_at_parsed"), 60)
        )
        return pages.selectExpr(
            "hour_start",
            "1L AS pages",
            f"bigint({MEMBERS} IS NULL) AS bad_json",
            f"bigint({YEAR_LABEL} = '{UNPARSED}') AS unparsed",
            "bigint(state IS NOT NULL) AS with_state",
            "double(NULL) AS state_fraction",
        )

    def merge(self, df: DataFrame) -> DataFrame:
        metrics = ("pages", "bad_json", "unparsed", "with_state")
        hourly_df = df.groupBy("hour_start").agg(
            *(F.sum(name).alias(name) for name in metrics)
        )
        return hourly_df.withColumn("state_fraction", expr("with_state / pages"))


class ListingPageMatches(MergingJob):
    """Match each tender listing to its detail page, if scraped within the following 24 hours.

    A stream-stream outer join requires a watermark and would not emit the most recent unmatched
    listings. Instead, listings are written immediately and re-evaluated on every merge. The table
    also stores the earliest detail page for each key, as a row with a null `listed_at`.
    """

    reads = (TENDERS.name, TENDER_DETAILS.name)
    schema = (
        f"{KEY} string, listed_at timestamp_ntz, matched boolean, detailed_at timestamp_ntz,"
        " sector string"
    )

    def arrivals(self, listings: DataFrame, pages: DataFrame) -> DataFrame:
        pages = convert_rows(
            pages, TENDER_DETAILS, columns=(KEY, "scraped_at", "product_category")
        )
        scraped_at = scrape_time("scraped_at")
        sector = empty_to_null("product_category").alias("sector")
        events = union_all(
            [
                listings.select(
                    KEY, scraped_at.alias("listed_at"), lit(False).alias("matched")
                ),
                pages.select(KEY, scraped_at.alias("detailed_at"), sector),
            ]
        )
        return with_pushdown_barrier(events).filter(
            "coalesce(listed_at, detailed_at) IS NOT NULL"
        )

    def merge(self, df: DataFrame) -> DataFrame:
        df = shared(df, KEY, "listed_at")
        pages = df.filter("listed_at IS NULL").groupBy(KEY)
        pages = pages.agg(expr("min(struct(detailed_at, sector)) AS page"))
        in_window = "(page.detailed_at BETWEEN listed_at AND listed_at + INTERVAL 24 HOURS) IS TRUE"
        listings = lookup_join(
            df.filter("listed_at IS NOT NULL"), pages, [KEY]
        ).selectExpr(
            KEY,
            "listed_at",
            f"{in_window} AS matched",
            f"IF({in_window}, page, NULL) AS page",
        )
        return union_all([listings, pages]).select(
            KEY, "listed_at", "matched", "page.*"
        )

    def result(self) -> DataFrame:
        return self.table.read().filter("listed_at IS NOT NULL")


class WorkerSessions(MergingJob):
    """Sessionize each scraper worker's activity, splitting on gaps longer than 30 minutes.

    Rows are pre-aggregated to one span per worker and 30-minute bucket, since no gap within a
    bucket can exceed the limit. Only these spans are sorted, so each worker's window partition is
    bounded by elapsed time rather than row count.
    """

    reads = (TENDERS.name,)
    max_pause_minutes = 30
    schema = (
        "partition_id string, session_start timestamp_ntz, session_end timestamp_ntz,"
        " listings bigint, unparsed bigint"
    )

    def arrivals(self, listings: DataFrame) -> DataFrame:
        columns = ("partition_id", "scraped_at", YEAR_LABEL)
        listings = convert_rows(listings, TENDERS, columns=columns)
        events = with_pushdown_barrier(
            listings.withColumn("scraped_at", scrape_time("scraped_at"))
        )
        return events.filter("scraped_at IS NOT NULL").selectExpr(
            "partition_id",
            "scraped_at AS session_start",
            "scraped_at AS session_end",
            "1L AS listings",
            f"bigint({YEAR_LABEL} = '{UNPARSED}') AS unparsed",
        )

    def merge(self, df: DataFrame) -> DataFrame:
        time_bucket = floor_to_minutes(col("session_start"), self.max_pause_minutes)
        spans = self._joined(df.withColumn("part", time_bucket))
        window = Window.partitionBy("partition_id").orderBy("session_start")
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        gap = col("session_start") - F.max("session_end").over(preceding_window)
        is_new_session = gap > expr(f"INTERVAL {self.max_pause_minutes} MINUTES")
        flagged_df = spans.withColumn("resumes", is_new_session)
        return self._joined(
            flagged_df.withColumn("part", count_if("resumes").over(window))
        )

    @staticmethod
    def _joined(spans: DataFrame) -> DataFrame:
        """Aggregate spans into one per worker and `part`."""
        grouped = spans.groupBy("partition_id", "part")
        return grouped.agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("listings").alias("listings"),
            F.sum("unparsed").alias("unparsed"),
        ).drop("part")


def stream_scrape_quality(spark: SparkSession, source_dir: PathLike) -> DataFrame:
    """Return hourly tender page quality metrics. Pages without a scrape time get a null hour."""
    return HourlyPageQuality.backfill(spark, source_dir)


def stream_match_details(spark: SparkSession, source_dir: PathLike) -> DataFrame:
    """Return each tender listing and whether its detail page was scraped in the next 24 hours."""
    return ListingPageMatches.backfill(spark, source_dir)


def stream_scrape_sessions(spark: SparkSession, source_dir: PathLike) -> DataFrame:
    """Return each scraper worker's sessions. Gaps between sessions may indicate missing data."""
    return WorkerSessions.backfill(spark, source_dir)
