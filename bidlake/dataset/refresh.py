"""Refresh a tree from a newer full snapshot of its source, including deletions.

Both sides are aggregated to one digest per partition, which keeps the shuffle minimal. Only
partitions whose digests differ are reconverted, and each table is updated atomically.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, count

from bidlake.dataset.convert import (
    ConversionOptions,
    TableWrite,
    check_source,
    plan_write,
)
from bidlake.errors import RowCountError
from bidlake.operators.digests import content_digest
from bidlake.plans.conversion import filter_raw_rows
from bidlake.session import map_concurrently, create_report_df, run_concurrently
from bidlake.sources.locations import Location, PathLike
from bidlake.sources.scrape import Scrape
from bidlake.sources.tree import (
    ConversionState,
    collect_partition_stats,
    open_existing_tables,
)


def _partition_stats(df: DataFrame, label_col: str) -> dict[str, Row]:
    stats = df.groupBy(label_col).agg(
        count("*").alias("rows"), content_digest(df, label_col)
    )
    return {row[label_col]: row for row in stats.collect()}


def _refresh_action(before: Row | None, after: Row | None) -> str:
    if before is None or after is None:
        return "added" if before is None else "removed"
    return "unchanged" if before == after else "rewritten"


def _refresh_table(write: TableWrite) -> list[dict]:
    table = write.table
    label_col = write.table.label_column
    table.finish_pending()
    before, after = run_concurrently(
        table.spark,
        lambda: _partition_stats(table.read_declared(), label_col),
        lambda: _partition_stats(write.convert(write.raw), label_col),
    )
    changed = {
        label: stats.rows
        for label, stats in after.items()
        if stats != before.get(label)
    }
    removed = before.keys() - after.keys()
    if changed or removed:
        table.record(replace(table.state() or ConversionState(), source_stamp=None))
        df = filter_raw_rows(
            write.raw, table.spec, label_col, col(label_col).isin(list(changed))
        )
        with table.staging() as staged:
            new = table.stage(
                staged, write.convert(df), write.file_format, lambda _: write.origin
            )
            if {label: stats.row_count for label, stats in new.items()} != changed:
                raise RowCountError(
                    f"{table.root}: the snapshot changed while it was read"
                )
            table.commit(staged, changed, removed)

    row_counts = {
        label: stats.row_count
        for label, stats in collect_partition_stats(table).items()
    }
    if row_counts != {label: stats.rows for label, stats in after.items()}:
        raise RowCountError(
            f"{table.root} holds other rows than the snapshot: {row_counts}"
        )
    table.record(ConversionState(None, write.source_stamp, write.origin["source_url"]))
    provenance = table.provenance()
    return [
        {
            "table_name": table.spec.name,
            "year_label": label,
            "action": _refresh_action(before.get(label), after.get(label)),
            "rows_before": before[label].rows if label in before else 0,
            "rows_after": row_counts.get(label, 0),
            "scraped_at_max": provenance.get(label, {}).get("scraped_at_max"),
        }
        for label in sorted(before.keys() | after.keys())
    ]


def refresh_tree(
    spark: SparkSession,
    snapshot: PathLike,
    tree: PathLike,
    options: ConversionOptions = ConversionOptions(),
) -> DataFrame:
    """Update the tree's tables to match a fresh conversion of the snapshot.

    Returns each partition's `action`: 'added', 'removed', 'rewritten' or 'unchanged'. Files in
    unchanged partitions are not modified. Columns added after the initial conversion are not
    compared, and must be added again if a partition was rewritten.
    """
    scrape = Scrape(spark, snapshot)
    tables = open_existing_tables(Location.of(spark, tree))
    source_check = check_source(scrape, tables, options)
    writes = [plan_write(scrape, table, options, source_check) for table in tables]
    return create_report_df(
        spark,
        (
            row
            for rows in map_concurrently(spark, _refresh_table, writes)
            for row in rows
        ),
        "table_name string, year_label string, action string, rows_before bigint,"
        " rows_after bigint, scraped_at_max string",
    )
