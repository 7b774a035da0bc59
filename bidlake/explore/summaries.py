"""Aggregations by state, year, sector and day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    desc,
    expr,
    grouping,
    lead,
    year,
)

from bidlake.functions.numbers import if_positive
from bidlake.operators.joins import lookup_join, lookup_join_non_null
from bidlake.operators.ordering import first_per_group
from bidlake.operators.reuse import shared
from bidlake.plans.records import Records, Source
from bidlake.plans.specs import YEAR_LABEL


def state_year_summary(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Aggregate award counts, values and bid statistics by state and publication year."""
    awards = Records(spark, source_dir).awards(YEAR_LABEL, "state", "value", "bids")
    return awards.groupBy(YEAR_LABEL, "state").agg(
        F.count("*").alias("awards"),
        F.count("value").alias("valued_awards"),
        F.sum("value").alias("total_value"),
        F.max("value").alias("max_value"),
        avg("bids").alias("mean_bids"),
        expr("count_if(bids = 1) AS single_bid_awards"),
    )


def facet_counts(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Aggregate tenders, buyers and deposits for every state, year and sector filter combination.

    Grouping flags such as `any_state` distinguish an unset filter from a null value. The cube
    runs on rows pre-aggregated by buyer rather than on individual pages.
    """
    facets = {"state": "any_state", YEAR_LABEL: "any_year", "sector": "any_sector"}
    notices = Records(spark, source_dir).notices(*facets, "buyer", "emd_amount")
    buyer_totals = notices.groupBy(*facets, "buyer").agg(
        F.count("*").alias("notices"),
        F.sum(if_positive(col("emd_amount"))).alias("emd"),
    )
    cube = buyer_totals.cube(*facets).agg(
        *((grouping(facet) == 1).alias(flag) for facet, flag in facets.items()),
        F.sum("notices").alias("notices"),
        count_distinct("buyer").alias("buyers"),
        F.sum("emd").alias("total_emd"),
    )
    return cube.select(*facets.values(), *facets, "notices", "buyers", "total_emd")


def top_winners_by_state(
    spark: SparkSession, source_dir: Source, count: int = 10
) -> DataFrame:
    """Return the top firms by award count in each state. A joint award's value is split equally."""
    wins = Records(spark, source_dir).wins("state", "buyer", "value")
    winners = wins.groupBy("state", "winner").agg(
        F.count("*").alias("awards"),
        count_distinct("buyer").alias("buyers"),
        expr("sum(value / winner_count) AS total_value"),
    )
    top_winners = first_per_group(winners, ["state"], [desc("awards"), "winner"], count)
    return top_winners.selectExpr(
        "state", "place AS winner_rank", "winner", "awards", "buyers", "total_value"
    )


def sector_spend_growth(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Compute spend by sector and year, its share of the annual total and year-over-year growth.

    Award pages have no sector, so each award uses the minimum sector across its tender's pages.
    """
    records = Records(spark, source_dir)
    notices = records.unfiltered.notices("tender", "sector").dropna()
    sectors = notices.groupBy("tender").agg(F.min("sector").alias("sector"))
    awards = records.awards("tender", "value", "contract_day")
    spend = (
        lookup_join_non_null(
            awards.dropna(subset=["value", "contract_day"]), sectors, ["tender"]
        )
        .groupBy("sector", year("contract_day").alias("contract_year"))
        .agg(F.count("*").alias("awards"), F.sum("value").alias("total_value"))
    )
    spend = shared(spend, "sector", "contract_year")
    yearly_totals = spend.groupBy("contract_year").agg(
        F.sum("total_value").alias("year_value")
    )
    prev_year_window = (
        Window.partitionBy("sector").orderBy("contract_year").rangeBetween(-1, -1)
    )
    with_prev_year = spend.withColumn(
        "previous_value", F.max("total_value").over(prev_year_window)
    )
    return lookup_join(with_prev_year, yearly_totals, ["contract_year"]).selectExpr(
        "sector",
        "contract_year",
        "awards",
        "total_value",
        "total_value / year_value AS year_share",
        "previous_value",
        "total_value / previous_value AS growth_factor",
    )


def open_tenders_daily(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Count the tenders open for bids by day and portal.

    Instead of exploding each listing into one row per day, add 1 on its first day, subtract 1
    after its last, and take a running sum per portal. The number of dates bounds the window size.
    """
    listings = Records(spark, source_dir).tender_listings(
        "portal_type", "published_day", "closing_day"
    )
    events = listings.filter("closing_day >= published_day").selectExpr(
        "portal_type",
        "stack(2, published_day, 1, 0, closing_day, 0, 1) AS (day, opens, closes)",
    )
    daily_counts = events.groupBy("portal_type", "day").agg(
        F.sum("opens").alias("opens"), F.sum("closes").alias("closes")
    )
    portal_window = Window.partitionBy("portal_type").orderBy("day")
    intervals = daily_counts.withColumns(
        {
            "left_open": F.sum(expr("opens - closes")).over(portal_window),
            "next_day": lead("day").over(portal_window),
        }
    )
    open_day = expr("explode(sequence(day, IF(left_open > 0, next_day - 1, day)))")
    return intervals.withColumn("open_day", open_day).selectExpr(
        "portal_type",
        "open_day",
        "left_open + IF(open_day = day, closes, 0) AS open_tenders",
        "IF(open_day = day, opens, 0) AS newly_published",
        "IF(open_day = day, closes, 0) AS closing",
    )
