"""Upsert rescraped records into the converted tender listings, and diff two releases."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, struct

from bidlake.dataset.convert import build_table
from bidlake.operators.digests import compare_partitions
from bidlake.operators.joins import lookup_join
from bidlake.operators.state_tagging import StateDictionary
from bidlake.plans.conversion import convert_rows, is_valid_record
from bidlake.plans.specs import KEY, TENDERS, YEAR_LABEL
from bidlake.sources.locations import PathLike
from bidlake.sources.scrape import Scrape
from bidlake.sources.scratch import materialize
from bidlake.sources.tree import ConvertedTable


def latest_record(columns: Iterable[str] = TENDERS.source_columns) -> Column:
    """Aggregate a key's records to a struct of the latest record's non-key columns.

    Records are ordered by `scraped_at` (as a string, nulls lowest), then by `arrival_no`.
    """
    order_by = ("scraped_at", "arrival_no")
    return F.max(
        struct(*order_by, *(name for name in columns if name not in (KEY, *order_by)))
    )


def _select_updates(
    existing: DataFrame,
    rescrapes: DataFrame,
    dictionary: StateDictionary,
    label_col: str,
) -> DataFrame:
    """Return the latest rescrape of each key, converted, unless an existing row is newer.

    `stored_labels` lists the partitions that currently contain the key.
    """
    latest = (
        rescrapes.filter(is_valid_record())
        .groupBy(KEY)
        .agg(latest_record().alias("visit"))
    )
    matched = lookup_join(
        existing, rescrapes.select(KEY).distinct(), [KEY], "left_semi"
    )
    existing_by_key = matched.groupBy(KEY).agg(
        F.max("scraped_at").alias("stored_at"),
        collect_set(label_col).alias("stored_labels"),
    )
    updates = (
        latest.select(KEY, "visit.*")
        .join(existing_by_key, KEY, "left")
        .filter("stored_at IS NULL OR scraped_at >= stored_at")
    )
    columns = (*TENDERS.columns, label_col, "stored_labels")
    return materialize(convert_rows(updates, TENDERS, dictionary, columns), "accepted")


def _apply_updates(existing: DataFrame, updates: DataFrame) -> DataFrame:
    unchanged = lookup_join(existing, updates.select(KEY), [KEY], "left_anti")
    return unchanged.unionByName(
        updates.drop("stored_labels"), allowMissingColumns=True
    )


def upsert_listings(
    table: ConvertedTable, rescrapes: DataFrame, dictionary: StateDictionary
) -> list[str]:
    """Insert new listings, fully replace outdated ones, and ignore stale rescrapes.

    Only partitions that gain or lose a row are rewritten, in a single commit, and their labels are
    returned. The upsert is idempotent: applying the same rescrapes again rewrites nothing.
    """
    table.finish_pending()
    label_col = table.label_column
    updates = _select_updates(table.read_declared(), rescrapes, dictionary, label_col)
    labels = updates.selectExpr(
        f"explode(coalesce(stored_labels, array()) || array({label_col}))"
    )
    existing = table.read_all_columns(label for (label,) in labels.distinct().collect())

    replaced = lookup_join(existing, updates.select(KEY), [KEY], "left_semi")
    diff = compare_partitions(replaced, updates.drop("stored_labels"), label_col)
    changed = diff.filter("status <> 'same'").selectExpr(
        label_col, "new_rows - old_rows"
    )
    if row_deltas := dict(changed.collect()):
        table.rewrite(
            row_deltas,
            _apply_updates(existing, updates).filter(col(label_col).isin(*row_deltas)),
        )
    return sorted(row_deltas)


def upsert_rescrapes(spark: SparkSession, source_dir: PathLike) -> DataFrame:
    """Convert the tender listings, upsert the rescraped records, and return the table."""
    scrape = Scrape(spark, source_dir)
    table = build_table(spark, source_dir, TENDERS)
    upsert_listings(table, scrape.table("tender_rescrapes"), scrape.dictionary)
    return table.read_declared()


def diff_releases(spark: SparkSession, source_dir: PathLike) -> DataFrame:
    """Return a per-partition diff of the listings before and after upserting the rescrapes.

    Users of the old release need to download only the partitions whose status is not 'same'.
    """
    scrape = Scrape(spark, source_dir)
    converted = convert_rows(
        scrape.for_parsing(TENDERS.name), TENDERS, scrape.dictionary
    )
    old = materialize(converted, "old-release")
    rescrapes = scrape.table("tender_rescrapes")
    new = _apply_updates(
        old, _select_updates(old, rescrapes, scrape.dictionary, YEAR_LABEL)
    )
    return compare_partitions(old, new, YEAR_LABEL)
