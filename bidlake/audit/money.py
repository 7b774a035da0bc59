"""Audit reports on split, duplicate, mistyped or fabricated values and year-end spending."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    expr,
    regexp_extract,
    unix_date,
    when,
)

from bidlake.functions.numbers import clean_amount
from bidlake.functions.text import normal_form
from bidlake.operators.joins import lookup_join
from bidlake.operators.ordering import exact_medians
from bidlake.operators.reuse import with_pushdown_barrier, union_all
from bidlake.plans.conversion import field_text, with_parsed_json
from bidlake.plans.records import Records, Source
from bidlake.plans.specs import AOC_DETAILS, KEY
from bidlake.sources.scratch import materialize

# Purchases above this value require higher-level approval.
APPROVAL_LIMIT = 500_000
DIGITS = range(1, 10)
# The fiscal year runs from April to March.
FISCAL_MONTHS = (4, 5, 6, 7, 8, 9, 10, 11, 12, 1, 2, 3)


def split_purchases(
    spark: SparkSession,
    source_dir: Source,
    approval_limit: float = APPROVAL_LIMIT,
    span_days: int = 30,
    min_awards: int = 3,
) -> DataFrame:
    """Find rolling windows where a buyer's awards to one firm exceed the limit only in total.

    Awards above the limit are excluded. The rest are pre-aggregated by buyer, firm and day, so
    each window has at most one row per day.
    """
    awards = Records(spark, source_dir).awards(
        "buyer", "sole_winner", "contract_day", "value"
    )
    within_limit = awards.dropna().filter(col("value") <= approval_limit)
    daily = within_limit.groupBy(
        "buyer", col("sole_winner").alias("winner"), "contract_day"
    ).agg(F.count("*").alias("awards"), F.sum("value").alias("value"))
    rolling_window = (
        Window.partitionBy("buyer", "winner")
        .orderBy(unix_date("contract_day"))
        .rangeBetween(1 - span_days, 0)
    )
    totals = daily.select(
        "buyer",
        "winner",
        col("contract_day").alias("window_end"),
        F.min("contract_day").over(rolling_window).alias("first_day"),
        F.sum("awards").over(rolling_window).alias("awards"),
        F.sum("value").over(rolling_window).alias("total_value"),
    )
    return totals.filter(
        (col("awards") >= min_awards) & (col("total_value") > approval_limit)
    )


def values_below_limit(
    spark: SparkSession,
    source_dir: Source,
    approval_limit: float = APPROVAL_LIMIT,
    margin: float = 50_000,
) -> DataFrame:
    """Compare each buyer's award counts just below and just above the approval limit.

    Without manipulation, the counts should be about equal. `z_score` measures the surplus of
    awards that need no approval, in standard deviations.
    """
    awards = Records(spark, source_dir).awards("buyer", "value").dropna()
    excess = col("value") - approval_limit
    near_limit = awards.filter((excess > -margin) & (excess <= margin))
    buyer_stats = near_limit.groupBy("buyer").agg(
        count_if(excess <= 0).alias("just_under"),
        count_if(excess > 0).alias("just_over"),
    )
    z_score = expr("(just_under - just_over) / sqrt(just_under + just_over)")
    return buyer_stats.withColumn("z_score", z_score)


def duplicate_awards(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Find awards published under multiple keys and the value the duplicates add to totals."""
    dedup_cols = ["tender", "contract_day", "value", "winners"]
    awards = (
        Records(spark, source_dir)
        .awards(KEY, *dedup_cols)
        .dropna()
        .filter("size(winners) > 0")
    )
    groups = awards.groupBy(*dedup_cols).agg(
        F.min(KEY).alias("first_id"), F.count("*").alias("copies")
    )
    return groups.filter("copies > 1").selectExpr(
        "first_id",
        "tender AS tender_id",
        "contract_day",
        "value AS award_value",
        "winners",
        "copies",
        "value * (copies - 1) AS excess_value",
    )


def _awards_with_raw_values(pages: DataFrame) -> DataFrame:
    """Parse awards with a buyer and a positive value. `raw_value` exists only in the page JSON."""
    pages = with_parsed_json(pages).select(
        KEY,
        normal_form(field_text(AOC_DETAILS.field("organisation_name"))).alias("buyer"),
        field_text(AOC_DETAILS.field("contract_value")).alias("raw_value"),
    )
    awards = with_pushdown_barrier(pages.withColumn("value", clean_amount("raw_value")))
    return awards.filter("buyer IS NOT NULL AND value > 0")


def value_outliers(
    spark: SparkSession, source_dir: Source, factor: float = 50, min_awards: int = 10
) -> DataFrame:
    """Find awards more than `factor` times above or below their buyer's exact median value.

    `raw_value` is the original text, used to tell data entry or cleaning errors from real prices.
    """
    pages = Records(spark, source_dir).converted(AOC_DETAILS, KEY, "raw_json")
    awards = materialize(_awards_with_raw_values(pages), "valued-awards")
    medians = exact_medians(awards, ["buyer"], "value").filter(
        col("group_size") >= min_awards
    )
    value, median = col("value"), col("median")
    direction = when(value > median * factor, "high").when(
        value * factor < median, "low"
    )
    classified = lookup_join(awards, medians, ["buyer"], "inner").withColumn(
        "direction", direction
    )
    return classified.filter("direction IS NOT NULL").selectExpr(
        KEY,
        "buyer",
        "value AS award_value",
        "raw_value",
        "group_size AS buyer_awards",
        "median AS buyer_median",
        "value / median AS ratio",
        "direction",
    )


def _first_digits(records: Records) -> DataFrame:
    """Return the `buyer` and leading `digit` of each award with a value of at least 1.

    A double >= 1 cast to a string starts with its leading digit. Values that overflow a double
    need the raw page text, so for a converted dataset the JSON is read only for those awards.
    """
    if records.is_stored(AOC_DETAILS):
        is_infinite = col("contract_value") == math.inf
        pages = records.matching(
            AOC_DETAILS, "contract_value", is_infinite, KEY, "raw_json"
        )
        finite_awards = (
            records.awards("buyer", "value").dropna().filter(col("value") < math.inf)
        )
        awards = union_all([finite_awards, _awards_with_raw_values(pages)])
    else:
        awards = _awards_with_raw_values(
            records.converted(AOC_DETAILS, KEY, "raw_json")
        )
    value_text = when(col("value") < math.inf, col("value").cast("string"))
    digit = regexp_extract(coalesce(value_text, "raw_value"), "[1-9]", 0).cast("int")
    return awards.filter("value >= 1").select("buyer", digit.alias("digit"))


def first_digit_test(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Test each buyer's leading digits against Benford's law; a high `chi_square` merits review."""
    digits = _first_digits(Records(spark, source_dir))
    counts_sql = ", ".join(f"count_if(digit = {digit})" for digit in DIGITS)
    buyer_stats = digits.groupBy("buyer").agg(
        F.count("*").alias("awards"), expr(f"array({counts_sql}) AS digit_counts")
    )
    expected = {digit: f"(awards * {math.log10(1 + 1 / digit)!r}D)" for digit in DIGITS}
    terms = (
        f"pow(digit_counts[{d - 1}] - {count}, 2) / {count}"
        for d, count in expected.items()
    )
    return buyer_stats.selectExpr(
        "*",
        f"{' + '.join(terms)} AS chi_square",
        "int(array_position(digit_counts, array_max(digit_counts))) AS top_digit",
    )


def year_end_rush(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Compute each buyer's share of fiscal-year spend awarded in March, before budgets expire."""
    awards = (
        Records(spark, source_dir).awards("buyer", "contract_day", "value").dropna()
    )
    with_fiscal_year = awards.selectExpr(
        "buyer",
        "value",
        "month(contract_day) AS month",
        f"year(add_months(contract_day, {1 - FISCAL_MONTHS[0]})) AS fiscal_year",
    )
    monthly_counts_sql = ", ".join(
        f"count_if(month = {month})" for month in FISCAL_MONTHS
    )
    yearly_stats = with_fiscal_year.groupBy("buyer", "fiscal_year").agg(
        F.count("*").alias("awards"),
        F.sum("value").alias("total_value"),
        expr(f"array({monthly_counts_sql}) AS monthly_awards"),
        expr(f"sum(IF(month = {FISCAL_MONTHS[-1]}, value, 0)) AS march_value"),
    )
    return yearly_stats.withColumn("march_share", expr("march_value / total_value"))
