"""Row count reconciliation, duplicate key detection and sampling for spot checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, expr, lit, sort_array

from bidlake.dataset.convert import build_tree
from bidlake.functions.hashing import row_hash, seeded_hash
from bidlake.operators.ordering import first_per_group
from bidlake.operators.reuse import union_all
from bidlake.operators.sampling import bottom_k_sample
from bidlake.plans.conversion import convert_rows
from bidlake.plans.specs import (
    DETAIL_TABLES,
    KEY,
    TABLES,
    TEST_KEY,
    YEAR_LABEL,
    TableSpec,
)
from bidlake.sources.locations import Location, PathLike
from bidlake.sources.scrape import Scrape
from bidlake.sources.tree import open_tables


def _table_name_expr(spec: TableSpec) -> str:
    return f"'{spec.name}' AS table_name"


def reconcile_tree(
    spark: SparkSession, source_dir: PathLike, tree: PathLike
) -> DataFrame:
    """Reconcile raw row counts with written, null-key and test rows per table and partition."""
    scrape, dfs = Scrape(spark, source_dir), []
    drop_reason = (
        f"CASE WHEN {KEY} IS NULL THEN 'null' WHEN {KEY} = '{TEST_KEY}' THEN 'test' END"
    )
    for table in open_tables(Location.of(spark, tree)):
        spec = table.spec
        partition_exprs = (
            _table_name_expr(spec),
            f"{table.label_column} AS {YEAR_LABEL}",
        )
        raw_df = convert_rows(
            scrape.table(spec.name), spec, columns=(KEY, table.label_column)
        )
        dfs.append(
            raw_df.selectExpr(
                *partition_exprs, "true AS is_raw", f"{drop_reason} AS fate"
            )
        )
        dfs.append(
            table.read_declared().selectExpr(*partition_exprs, "false AS is_raw")
        )
    partitions = union_all(dfs).groupBy("table_name", YEAR_LABEL)
    counts = partitions.agg(
        expr("count_if(is_raw) AS raw_rows"),
        expr("count_if(fate = 'null') AS null_keys"),
        expr("count_if(fate = 'test') AS test_rows"),
        expr("count_if(NOT is_raw) AS written_rows"),
    )
    return counts.withColumn(
        "balanced", expr("raw_rows = null_keys + test_rows + written_rows")
    )


def reconcile_partition_counts(spark: SparkSession, source_dir: PathLike) -> DataFrame:
    """Convert the scrape, then reconcile raw row counts with written, null-key and test rows."""
    return reconcile_tree(spark, source_dir, build_tree(spark, source_dir))


def _tables_with_duplicates(scrape: Scrape) -> set[str]:
    keys = union_all(
        scrape.kept(spec.name).selectExpr(_table_name_expr(spec), KEY)
        for spec in TABLES
    )
    duplicates = keys.groupBy("table_name", KEY).count().filter("count > 1")
    return {
        row.table_name for row in duplicates.select("table_name").distinct().collect()
    }


def duplicate_keys(spark: SparkSession, source_dir: PathLike) -> DataFrame:
    """Return the keys that occur more than once in a table.

    `distinct_rows` distinguishes exact duplicates from conflicting rows, and `year_labels` shows
    whether they span partitions. A first pass over just the keys avoids a full scan of tables
    that have no duplicates.
    """
    scrape = Scrape(spark, source_dir)
    affected_tables = _tables_with_duplicates(scrape)

    def hash_rows(spec: TableSpec) -> DataFrame:
        df = scrape.kept(spec.name).filter(lit(spec.name in affected_tables))
        df = df.withColumn("content", row_hash(spec.source_columns))
        converted_df = convert_rows(df, spec, columns=(KEY, YEAR_LABEL, "content"))
        return converted_df.selectExpr(
            _table_name_expr(spec), KEY, YEAR_LABEL, "content.*"
        )

    hashed_df = union_all(map(hash_rows, TABLES))
    versions = hashed_df.groupBy(*hashed_df.columns).count()
    key_stats = versions.groupBy("table_name", KEY).agg(
        F.sum("count").alias("row_count"),
        count("*").alias("distinct_rows"),
        sort_array(collect_set(YEAR_LABEL)).alias("year_labels"),
    )
    return key_stats.filter("row_count > 1").withColumn(
        "crosses_partitions", F.size("year_labels") > 1
    )


def sample_detail_rows(
    spark: SparkSession, source_dir: PathLike, size: int = 100, seed: int = 42
) -> DataFrame:
    """Return a deterministic sample of exactly `size` pages per detail table for manual review.

    Pages with the smallest seeded key hash are selected, so the sample is independent of row
    order and a smaller sample is a prefix of a larger one. Only sampled pages are parsed.
    """
    scrape = Scrape(spark, source_dir)
    sort_cols = ["draw", KEY]

    def sample_table(spec: TableSpec) -> DataFrame:
        sampled_df = bottom_k_sample(
            scrape.kept(spec.name), seeded_hash(KEY, seed), size, KEY
        )
        converted_df = convert_rows(
            sampled_df, spec, columns=(*sort_cols, YEAR_LABEL, "raw_json")
        )
        return converted_df.selectExpr(_table_name_expr(spec), "*")

    ranked_df = first_per_group(
        union_all(map(sample_table, DETAIL_TABLES)), ["table_name"], sort_cols, size
    )
    return ranked_df.selectExpr(
        "table_name", "place AS sample_rank", KEY, YEAR_LABEL, "raw_json"
    )
