"""Data profiles that explain nulls and anomalies in the converted data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    count_if,
    exists,
    expr,
    inline,
    lit,
    octet_length,
    struct,
    when,
)

from bidlake.functions.json_text import is_json_value, text_array
from bidlake.functions.numbers import (
    AMOUNT,
    COUNT,
    clean_amount,
    clean_count,
    is_plain_number,
)
from bidlake.functions.text import is_blank, number_shape, time_shape
from bidlake.functions.times import portal_time, scrape_time, strip_offset
from bidlake.operators.reuse import with_pushdown_barrier, union_all
from bidlake.plans.conversion import MEMBERS, field_text, with_parsed_json
from bidlake.plans.records import Records, Source
from bidlake.plans.specs import DETAIL_TABLES, KEY, TABLES, YEAR_LABEL, TableSpec
from bidlake.sources.locations import PathLike
from bidlake.sources.scratch import materialize


def _known_keys(spec: TableSpec) -> Column:
    return text_array([field.key for field in spec.fields])


def column_population(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Compute the fill rate of each converted column per partition.

    Empty strings count as populated and are also reported separately. Each table is aggregated
    before it is unpivoted to one row per column.
    """
    records = Records(spark, source_dir)

    def profile_table(spec: TableSpec) -> DataFrame:
        stat_exprs = []
        for name in spec.columns:
            empty_expr = (
                f"count_if({name} = '')" if spec.sql_type(name) == "string" else "0L"
            )
            stat_exprs.append(
                f"struct('{name}' AS column_name, count(*) AS total_rows,"
                f" count({name}) AS non_null_rows, {empty_expr} AS empty_rows)"
            )
        by_partition = records.converted(spec).groupBy(YEAR_LABEL)
        stats_df = by_partition.agg(expr(f"array({', '.join(stat_exprs)}) AS figures"))
        return stats_df.selectExpr(
            f"'{spec.name}' AS table_name", YEAR_LABEL, "inline(figures)"
        )

    profiles_df = union_all(map(profile_table, TABLES))
    return profiles_df.withColumn("fraction", expr("non_null_rows / total_rows"))


def json_key_census(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Count the top-level JSON keys in detail pages. Keys that are not `known` have no column."""
    records = Records(spark, source_dir)
    explode_keys_expr = f"explode(array_distinct(map_keys({MEMBERS}))) AS json_key"

    def count_keys(spec: TableSpec) -> DataFrame:
        pages_df = with_parsed_json(records.converted(spec, KEY, "raw_json"))
        by_key = pages_df.selectExpr(KEY, MEMBERS, explode_keys_expr).groupBy(
            "json_key"
        )
        counts_df = by_key.agg(
            count("*").alias("rows_with_key"),
            expr(f"count_if({MEMBERS}[json_key] <> '') AS rows_filled"),
            F.min(KEY).alias("example_id"),
        )
        return counts_df.select(
            lit(spec.name).alias("table_name"),
            "json_key",
            array_contains(_known_keys(spec), col("json_key")).alias("known"),
            "rows_with_key",
            "rows_filled",
            "example_id",
        )

    return union_all(map(count_keys, DETAIL_TABLES))


def unreadable_details(
    spark: SparkSession, source_dir: Source, quarantine: PathLike | None = None
) -> DataFrame:
    """Return pages whose JSON yields no known field, with the failure reason, for re-scraping.

    The rows are also written, with their raw JSON, as a table in the new folder `quarantine`.
    """
    records = Records(spark, source_dir)

    def classify_pages(spec: TableSpec) -> DataFrame:
        members = col(MEMBERS)
        has_known_field = exists(
            _known_keys(spec), lambda key: members[key].isNotNull()
        )
        reason = (
            when(members.isNotNull(), when(~has_known_field, "no_known_field"))
            .when(is_blank("raw_json"), "missing")
            .when(is_json_value("raw_json"), "not_object")
            .otherwise("malformed")
        )
        pages_df = with_parsed_json(
            records.converted(spec, KEY, "tender_id", "raw_json")
        )
        return pages_df.select(
            lit(spec.name).alias("table_name"),
            KEY,
            "tender_id",
            reason.alias("reason"),
            octet_length("raw_json").cast("bigint").alias("json_bytes"),
            "raw_json",
        )

    unreadable_df = with_pushdown_barrier(
        union_all(map(classify_pages, DETAIL_TABLES))
    ).filter("reason IS NOT NULL")
    return materialize(unreadable_df.hint("rebalance"), "quarantine", quarantine).drop(
        "raw_json"
    )


def numeric_cleaning_audit(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Summarize the cleaning results for each raw format of amounts and counts.

    Rows counted in `cleaned_rows` but not in `plain_rows` were recovered by cleaning; rows not
    in `cleaned_rows` became null. A format whose values are all very small, such as 'a. 9' for
    'Rs. 750', was parsed incorrectly.
    """
    records = Records(spark, source_dir)

    def extract_raw_numbers(spec: TableSpec) -> DataFrame:
        structs = (
            struct(
                lit(field.column).alias("column_name"),
                lit(field.kind == AMOUNT).alias("is_amount"),
                field_text(field).alias("text"),
            )
            for field in spec.fields
            if field.kind in (AMOUNT, COUNT)
        )
        return with_parsed_json(records.converted(spec, "raw_json")).select(
            inline(array(*structs))
        )

    text = col("text")
    is_amount = col("is_amount")
    is_plain = when(is_amount, is_plain_number(text, AMOUNT)).otherwise(
        is_plain_number(text, COUNT)
    )
    raw_df = union_all(map(extract_raw_numbers, DETAIL_TABLES)).filter(text.isNotNull())
    cleaned_df = raw_df.select(
        "column_name",
        number_shape(text).alias("shape"),
        when(is_amount, clean_amount(text))
        .otherwise(clean_count(text))
        .alias("number"),
        is_plain.alias("plain"),
    )
    return cleaned_df.groupBy("column_name", "shape").agg(
        count("*").alias("row_count"),
        expr("count_if(plain AND number IS NOT NULL) AS plain_rows"),
        count("number").alias("cleaned_rows"),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
    )


def unparsed_time_shapes(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Count unparseable timestamps by format, and how many fail only due to a time zone offset."""
    records = Records(spark, source_dir)

    def extract_raw_times(spec: TableSpec) -> DataFrame:
        columns = list(
            dict.fromkeys(
                [spec.published_column, *spec.portal_times, *spec.scrape_times]
            )
        )
        long_df = records.converted(spec, *columns).unpivot(
            [], columns, "column_name", "text"
        )
        is_scrape_time = col("column_name").isin(list(spec.scrape_times))
        return long_df.withColumns(
            {"table_name": lit(spec.name), "is_scrape_time": is_scrape_time}
        )

    def is_parseable(text: Column) -> Column:
        parsed = when(col("is_scrape_time"), scrape_time(text)).otherwise(
            portal_time(text)
        )
        return parsed.isNotNull()

    text = col("text")
    raw_df = union_all(
        extract_raw_times(spec) for spec in TABLES if spec.published_column
    )
    unparsed_df = raw_df.filter(text.isNotNull() & ~is_parseable(text))
    return unparsed_df.groupBy(
        "table_name", "column_name", time_shape(text).alias("shape")
    ).agg(
        count("*").alias("row_count"),
        count_if(is_parseable(strip_offset(text))).alias("offset_only_rows"),
        F.min(text).alias("example"),
    )
