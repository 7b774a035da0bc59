"""Audit one state, span of years or sector of a tree, and sum up the findings per buyer."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit

from bidlake.audit.competition import buyer_concentration, repeat_winner_streaks
from bidlake.audit.money import split_purchases, value_outliers
from bidlake.dataset.convert import build_tree
from bidlake.operators.joins import lookup_join_non_null
from bidlake.operators.reuse import union_all
from bidlake.plans.records import Records, Scope
from bidlake.plans.specs import AOC_DETAILS, DETAIL_TABLES, KEY, TENDER_DETAILS, TENDERS
from bidlake.session import map_concurrently
from bidlake.sources.locations import PathLike
from bidlake.sources.scratch import materialize, output_location

Report = Callable[[SparkSession, Scope], DataFrame]

# The reports that a buyer's summary draws on, and what each of their findings adds to it.
BUYER_SUMMARY_REPORTS = {
    buyer_concentration: "hhi",
    split_purchases: "1 AS split_windows",
    repeat_winner_streaks: "1 AS streaks",
    value_outliers: "1 AS outliers",
}


def run_report(spark: SparkSession, scope: Scope, report: Report) -> DataFrame:
    """Run any analysis on a scope. A finding gets the `state` of the scope, its buyer or record."""
    findings = report(spark, scope)
    records = Records(spark, scope)
    key = next(
        (name for name in ("state", "buyer", KEY) if name in findings.columns), None
    )
    if key != "state" and scope.state is not None:
        return findings.withColumn("state", lit(scope.state))
    if key in ("state", None):
        return findings
    readers = {
        AOC_DETAILS: records.awards,
        TENDER_DETAILS: records.notices,
        TENDERS: records.tender_listings,
    }
    specs = list(filter(records.is_stored, readers)) or readers
    named = union_all(readers[spec](key, "state") for spec in specs)
    return lookup_join_non_null(
        findings, named.groupBy(key).agg(F.min("state").alias("state")), [key]
    )


def run_audit(
    spark: SparkSession, scope: Scope, report: Report, target: PathLike | None = None
) -> DataFrame:
    """Store the `findings_in` a scope in a new folder, and return them."""
    return materialize(run_report(spark, scope, report), report.__name__, target)


def summarize_findings_by_buyer(
    spark: SparkSession, scope: Scope, target: PathLike | None = None
) -> DataFrame:
    """Each buyer's awards in the scope, and what the `SUMMED_REPORTS` find among them.

    Each report's findings are stored under its name in the folder `target`.
    """
    folder = output_location(spark, target, "findings")

    def found(report: Report) -> DataFrame:
        findings = run_audit(spark, scope, report, folder / report.__name__)
        return findings.selectExpr("buyer", BUYER_SUMMARY_REPORTS[report])

    awards = Records(spark, scope).awards("buyer", KEY, "state", "value", "bids")
    parts = [
        awards.filter("buyer IS NOT NULL"),
        *map_concurrently(spark, found, BUYER_SUMMARY_REPORTS),
    ]
    buyers = union_all(parts).groupBy("buyer")
    return buyers.agg(
        F.min("state").alias("state"),
        count(KEY).alias("awards"),
        F.sum("value").alias("total_value"),
        expr("count_if(bids = 1) AS single_bid_awards"),
        F.max("hhi").alias("hhi"),
        *(count(name).alias(name) for name in ("split_windows", "streaks", "outliers")),
    )


def audit_by_filter(
    spark: SparkSession,
    source_dir: PathLike,
    state: str = "Velmora Uplands",
    first_year: int = 2020,
    last_year: int = 2025,
    sector: str = "Civil Works",
    target: PathLike | None = None,
) -> DataFrame:
    """Convert the pages and audit them in four scopes, each one filter narrower than the last."""
    scopes = {
        "all": Scope(
            build_tree(spark, source_dir, tables=[t.name for t in DETAIL_TABLES])
        )
    }
    scopes["state"] = replace(scopes["all"], state=state)
    scopes["state_years"] = replace(
        scopes["state"], first_year=first_year, last_year=last_year
    )
    scopes["state_years_sector"] = replace(scopes["state_years"], sector=sector)
    folder = output_location(spark, target, "findings")

    def summary(name: str) -> DataFrame:
        buyers = summarize_findings_by_buyer(spark, scopes[name], folder / name)
        return buyers.select(lit(name).alias("scope_name"), "*")

    return union_all(map_concurrently(spark, summary, scopes))
