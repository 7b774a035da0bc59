"""Conversion jobs that return their output. Without a `target` they write to scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from bidlake.dataset.convert import (
    ConversionOptions,
    build_table,
    build_tree,
    convert_tree,
)
from bidlake.operators.reuse import union_all
from bidlake.plans.conversion import publication_time
from bidlake.plans.records import Records, Source
from bidlake.plans.specs import (
    AOC_DETAILS,
    AOC_TENDERS,
    PERIOD_LABEL,
    TABLES,
    TENDER_DETAILS,
    TENDERS,
    YEAR_LABEL,
    TableSpec,
)
from bidlake.session import map_concurrently, create_report_df
from bidlake.sources import provenance
from bidlake.sources.locations import Location, PathLike
from bidlake.sources.tree import ConvertedTable, open_tables
from bidlake.sources.writers import DEFAULT_ZSTD_LEVEL

TRIAL_ROWS = 1_000


def convert_aoc_tenders(
    spark: SparkSession,
    source_dir: PathLike,
    target: PathLike | None = None,
    zstd_level: int = DEFAULT_ZSTD_LEVEL,
) -> DataFrame:
    """Write award listings tagged with their state, partitioned by listing year."""
    return build_table(
        spark, source_dir, AOC_TENDERS, target, zstd_level
    ).read_declared()


def convert_aoc_details(
    spark: SparkSession,
    source_dir: PathLike,
    target: PathLike | None = None,
    zstd_level: int = DEFAULT_ZSTD_LEVEL,
) -> DataFrame:
    """Write award pages as typed columns plus raw JSON, partitioned by publication year."""
    return build_table(
        spark, source_dir, AOC_DETAILS, target, zstd_level
    ).read_declared()


def convert_tenders(
    spark: SparkSession,
    source_dir: PathLike,
    target: PathLike | None = None,
    zstd_level: int = DEFAULT_ZSTD_LEVEL,
) -> DataFrame:
    """Write tender listings with parsed timestamps and state, partitioned by publication year."""
    return build_table(spark, source_dir, TENDERS, target, zstd_level).read_declared()


def convert_tender_details(
    spark: SparkSession,
    source_dir: PathLike,
    target: PathLike | None = None,
    zstd_level: int = DEFAULT_ZSTD_LEVEL,
) -> DataFrame:
    """Write tender pages as typed columns plus raw JSON, partitioned by publication year."""
    return build_table(
        spark, source_dir, TENDER_DETAILS, target, zstd_level
    ).read_declared()


def convert_dataset(
    spark: SparkSession, source_dir: PathLike, target: PathLike | None = None
) -> DataFrame:
    """Convert all four tables and report input and output row counts for each."""
    outcomes = convert_tree(spark, source_dir, target).tables
    rows_in = sum(outcome.source_rows for outcome in outcomes)
    rows_out = sum(outcome.stored_rows for outcome in outcomes)
    totals = {
        "total_rows_written": rows_out,
        "counts_match": rows_in == rows_out
        and not any(outcome.error for outcome in outcomes),
    }
    return create_report_df(
        spark,
        (outcome.figures() | totals for outcome in outcomes),
        "table_name string, source_rows bigint, rows_written bigint, partitions_written bigint,"
        " partitions_failed bigint, files_written bigint, total_rows_written bigint,"
        " counts_match boolean",
    )


def convert_by_quarter(
    spark: SparkSession, source_dir: PathLike, target: PathLike | None = None
) -> DataFrame:
    """Write the tables that have a publication timestamp, partitioned by quarter.

    Returns each partition's row count and publication time range.
    """
    specs = [spec for spec in TABLES if spec.published_column]
    options = ConversionOptions(by_quarter=True)
    tree = build_tree(spark, source_dir, target, [spec.name for spec in specs], options)
    is_quarter = col(PERIOD_LABEL).contains("-q")

    def read_publication_times(table: ConvertedTable) -> DataFrame:
        return table.read_declared().select(
            lit(table.spec.name).alias("table_name"),
            PERIOD_LABEL,
            when(is_quarter, publication_time(table.spec)).alias("published"),
        )

    tables = [ConvertedTable(tree, spec, PERIOD_LABEL) for spec in specs]
    publications_df = union_all(map_concurrently(spark, read_publication_times, tables))
    return publications_df.groupBy("table_name", PERIOD_LABEL).agg(
        count("*").alias("row_count"),
        F.min("published").alias("first_published"),
        F.max("published").alias("last_published"),
    )


def convert_smoke_run(
    spark: SparkSession,
    source_dir: PathLike,
    target: PathLike | None = None,
    row_limit: int = TRIAL_ROWS,
) -> DataFrame:
    """Smoke-test the conversion on a few rows per table. A later full run overwrites the output."""
    tree = build_tree(
        spark, source_dir, target, options=ConversionOptions(row_limit=row_limit)
    )

    def summarize_table(table: ConvertedTable) -> dict:
        df = table.read_all_columns()
        labels = table.labels()
        return {
            "table_name": table.spec.name,
            "rows_written": df.count(),
            "column_count": len(df.drop(table.label_column).columns) if labels else 0,
            "partitions_written": len(labels),
        }

    return create_report_df(
        spark,
        map_concurrently(spark, summarize_table, open_tables(tree)),
        "table_name string, rows_written bigint, column_count int, partitions_written bigint",
    )


def preview_partitions(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Return the partitions a conversion would write, with row counts and scrape time ranges.

    Nothing is written. Use `table_share` to detect partition skew before a long run.
    """
    records = Records(spark, source_dir)

    def read_partition_labels(spec: TableSpec) -> DataFrame:
        columns = (
            [YEAR_LABEL, "scraped_at"] if "scraped_at" in spec.columns else [YEAR_LABEL]
        )
        return records.converted(spec, *columns).withColumn(
            "table_name", lit(spec.name)
        )

    labels_df = union_all(map(read_partition_labels, TABLES))
    partitions_df = labels_df.groupBy("table_name", YEAR_LABEL).agg(
        count("*").alias("row_count"),
        F.min("scraped_at").alias("scraped_at_min"),
        F.max("scraped_at").alias("scraped_at_max"),
    )
    share = expr("row_count / sum(row_count) OVER (PARTITION BY table_name)")
    return partitions_df.withColumn("table_share", share)


def read_provenance(spark: SparkSession, tree: PathLike) -> DataFrame:
    """Read a tree's provenance as one row per partition, with one string column per entry."""
    tables = open_tables(Location.of(spark, tree))
    rows = (
        metadata
        for table in tables
        for metadata in table.provenance().values()
        if metadata
    )
    return create_report_df(
        spark, rows, ", ".join(f"{name} string" for name in provenance.ENTRY_NAMES)
    )


def partition_provenance(spark: SparkSession, source_dir: PathLike) -> DataFrame:
    """Convert the scrape and return each partition's provenance metadata."""
    return read_provenance(spark, build_tree(spark, source_dir))
