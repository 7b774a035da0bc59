"""Query a converted output tree by partition, with filters, or with custom SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from bidlake.dataset.convert import build_table, build_tree
from bidlake.functions.times import TOO_LATE
from bidlake.operators.reuse import union_all
from bidlake.plans.specs import (
    AOC_TENDERS,
    KEY,
    TENDER_DETAILS,
    YEAR_LABEL,
    select_tables,
)
from bidlake.session import map_concurrently
from bidlake.sources.locations import Location, PathLike
from bidlake.sources.tree import ConvertedTable, open_existing_tables, list_tree_files

AWARD_MONEY_BY_STATE_AND_PORTAL = """
    SELECT listing.state, listing.portal_type,
           count(*) AS listings,
           count(page.internal_id) AS with_detail,
           count_if(page.contract_value > 0) AS valued,
           sum(page.contract_value) FILTER (WHERE page.contract_value > 0) AS total_value
    FROM aoc_tenders AS listing
    LEFT JOIN aoc_details AS page ON page.internal_id = listing.internal_id
    GROUP BY listing.state, listing.portal_type
"""


def _open_tables(
    spark: SparkSession,
    tree_path: PathLike,
    names: list[str] | None,
    allow_incomplete: bool,
) -> list[ConvertedTable]:
    tables = open_existing_tables(Location.of(spark, tree_path), select_tables(names))
    for table in [] if allow_incomplete else tables:
        table.require_complete()
    return tables


def open_table(
    spark: SparkSession, tree_path: PathLike, name: str, allow_incomplete: bool = False
) -> ConvertedTable:
    """Open a stored table. Output of a trial or failed conversion requires `allow_incomplete`."""
    return _open_tables(spark, tree_path, [name], allow_incomplete)[0]


def describe_tree(spark: SparkSession, tree_path: PathLike) -> DataFrame:
    """Return statistics and the first file path for each partition, in any supported layout."""
    tables = open_existing_tables(Location.of(spark, tree_path))
    df = union_all(
        table.read_declared().selectExpr(
            f"'{table.spec.name}' AS table_name",
            f"{table.label_column} AS {YEAR_LABEL}",
            KEY,
            "state",
            "year",
        )
        for table in tables
    )
    partition_cols = ["table_name", YEAR_LABEL]
    stats = df.groupBy(*partition_cols).agg(
        count("*").alias("row_count"),
        count_distinct(KEY).alias("distinct_keys"),
        count("state").alias("state_rows"),
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"),
    )
    files = (
        list_tree_files(tables)
        .groupBy(*partition_cols)
        .agg(F.min("path").alias("file_path"))
    )
    return stats.join(files, partition_cols)


def read_partition(
    spark: SparkSession, tree_path: PathLike, table: str, label: str
) -> DataFrame:
    """Read one partition without opening any others. Return no rows if it does not exist."""
    return open_table(spark, tree_path, table).read_all_columns([label])


def filter_table(
    table: ConvertedTable,
    state: str | None = None,
    first_year: int | None = None,
    last_year: int | None = None,
    sector: str | None = None,
    sector_column: str = "product_category",
) -> DataFrame:
    """Return the rows matching all given filters, pruning partitions outside the year range."""
    df = table.read_declared(table.labels_of_years(first_year, last_year))
    if first_year is not None:
        df = df.filter(col("year") >= first_year)
    if last_year is not None:
        df = df.filter(col("year") <= last_year)
    if state is not None:
        df = df.filter(col("state") == state)
    if sector is not None:
        df = df.filter(col(sector_column) == sector)
    return df


def register_views(
    spark: SparkSession, tree_path: PathLike, allow_incomplete: bool = False
) -> None:
    """Register each table as a temp view of the same name, and drop the views of missing tables."""
    tables = _open_tables(spark, tree_path, None, allow_incomplete)
    for spec in select_tables():
        spark.catalog.dropTempView(spec.name)
    for table, df in zip(
        tables, map_concurrently(spark, ConvertedTable.read_all_columns, tables)
    ):
        df.createOrReplaceTempView(table.spec.name)


def run_sql(
    spark: SparkSession,
    tree_path: PathLike,
    statement: str,
    allow_incomplete: bool = False,
) -> DataFrame:
    """Run a Spark SQL statement on the tree. Filtering on `year_label` prunes partitions."""
    register_views(spark, tree_path, allow_incomplete)
    return spark.sql(statement)


def read_one_partition(
    spark: SparkSession, source_dir: PathLike, label: str = TOO_LATE
) -> DataFrame:
    """Convert the award listings and read one partition (default: invalid future years)."""
    tree_path = build_tree(spark, source_dir, tables=[AOC_TENDERS.name])
    df = read_partition(spark, tree_path, AOC_TENDERS.name, label)
    return df.select(
        KEY, "year", "aoc_date", "tender_id", "org_name", "state", YEAR_LABEL
    )


def explore_tenders(
    spark: SparkSession,
    source_dir: PathLike,
    state: str | None = "Velmora Uplands",
    first_year: int | None = 2020,
    last_year: int | None = 2025,
    sector: str | None = "Civil Works",
    sector_column: str = "product_category",
) -> DataFrame:
    """Convert the tender pages and filter them by state, year range and sector."""
    table = build_table(spark, source_dir, TENDER_DETAILS)
    return filter_table(
        table, state, first_year, last_year, sector, sector_column
    ).select(
        KEY,
        "tender_id",
        "year",
        "organisation_name",
        "location",
        "tender_title",
        "epublished_date",
        "emd_amount",
    )


def custom_sql(
    spark: SparkSession,
    source_dir: PathLike,
    statement: str = AWARD_MONEY_BY_STATE_AND_PORTAL,
) -> DataFrame:
    """Convert the scraped data and run SQL on it (default: award value by state and portal)."""
    return run_sql(spark, build_tree(spark, source_dir), statement)
