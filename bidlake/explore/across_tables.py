"""Cross-table views that combine the listing and detail tables for tenders and awards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, datediff, expr, lit

from bidlake.functions.text import normal_form, normalize_and_pad
from bidlake.operators.reuse import union_all
from bidlake.plans.records import Records, Source
from bidlake.plans.specs import (
    AOC_DETAILS,
    AOC_TENDERS,
    KEY,
    TABLES,
    TENDER_DETAILS,
    TENDERS,
    YEAR_LABEL,
    TableSpec,
)

LISTINGS_AND_PAGES = {
    "award": (AOC_TENDERS, AOC_DETAILS),
    "tender": (TENDERS, TENDER_DETAILS),
}


def search_records(
    spark: SparkSession, source_dir: Source, phrase: str = "pump house"
) -> DataFrame:
    """Return records whose title or description contains `phrase` as whole words, ignoring case."""
    records = Records(spark, source_dir)
    term = concat(lit(" "), normal_form(lit(phrase)), lit(" "))
    columns = (KEY, "tender_id", YEAR_LABEL, "state")

    def search_table(spec: TableSpec) -> DataFrame:
        col = spec.search_column
        df = records.matching(
            spec, col, normalize_and_pad(col).contains(term), *columns, col
        )
        return df.selectExpr(
            f"'{spec.name}' AS table_name", *columns, f"{col} AS searched_text"
        )

    return union_all(map(search_table, TABLES))


def tender_lifecycle(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Return one summary row per tender, from its first publication to its last award.

    The four tables are unioned and aggregated once, because a join would cause row fan-out.
    """
    records = Records(spark, source_dir)
    sources = {
        "tender_listings": records.tender_listings("tender", "published_day"),
        "notices": records.notices("tender", "published_day"),
        "award_listings": records.award_listings("tender"),
        "awards": records.awards("tender", "contract_day", "value"),
    }
    events = union_all(
        df.withColumn("source", lit(name)) for name, df in sources.items()
    )
    by_tender = events.filter("tender IS NOT NULL").groupBy(
        F.col("tender").alias("tender_id")
    )
    return by_tender.agg(
        *(expr(f"count_if(source = '{name}') AS {name}") for name in sources),
        F.min("published_day").alias("first_published"),
        F.min("contract_day").alias("first_contract"),
        F.max("contract_day").alias("last_contract"),
        F.sum("value").alias("total_value"),
    ).withColumn("days_to_award", datediff("first_contract", "first_published"))


def listing_detail_agreement(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Reconcile listings with details: count orphans, partition mismatches and state conflicts.

    Spark cannot split skewed partitions in a full outer join, so listings are pre-aggregated
    to the few combinations of partition label and state that each key has.
    """
    records = Records(spark, source_dir)
    columns = (KEY, YEAR_LABEL, "state")

    def join_details(record_kind: str) -> DataFrame:
        listing_spec, detail_spec = LISTINGS_AND_PAGES[record_kind]
        listings = records.converted(listing_spec, *columns).groupBy(*columns).count()
        details = records.converted(detail_spec, *columns)
        joined = listings.alias("listing").join(details.alias("page"), KEY, "full")
        return joined.selectExpr(
            f"'{record_kind}' AS record_kind",
            "coalesce(listing.year_label, 'absent') AS listing_label",
            "coalesce(page.year_label, 'absent') AS detail_label",
            "listing.state AS listing_state",
            "page.state AS detail_state",
            "coalesce(listing.count, 1) AS pairs",
        )

    conditions = {
        "same_state": "listing_state = detail_state",
        "conflicting_state": "listing_state <> detail_state",
        "listing_state_only": "listing_state IS NOT NULL AND detail_state IS NULL",
        "detail_state_only": "listing_state IS NULL AND detail_state IS NOT NULL",
    }
    pairs = union_all(map(join_details, LISTINGS_AND_PAGES))
    return pairs.groupBy("record_kind", "listing_label", "detail_label").agg(
        F.sum("pairs").alias("pairs"),
        *(
            expr(f"sum(IF({cond}, pairs, 0)) AS {name}")
            for name, cond in conditions.items()
        ),
    )
