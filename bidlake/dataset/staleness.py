"""Detect partitions whose content no longer matches the source, even if the row counts match."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from bidlake.functions.hashing import set_hash
from bidlake.plans.conversion import convert_rows
from bidlake.session import run_concurrently
from bidlake.sources.tree import ConvertedTable


def is_converted_from(table: ConvertedTable, fingerprint: str | None) -> bool:
    """Return whether the table was last converted from source files with this fingerprint."""
    state = table.state()
    return bool(state and fingerprint and state.source_stamp == fingerprint)


def stale_labels(
    table: ConvertedTable,
    labels: Collection[str],
    raw: DataFrame,
    fingerprint: str | None,
) -> list[str]:
    """Return the partition labels whose stored rows do not match the valid source rows in `raw`.

    The comparison is skipped if the source files are unchanged since the last conversion.
    """
    if not labels or is_converted_from(table, fingerprint):
        return []
    spec, label_col = table.spec, table.label_column
    hash_cols = [
        name if name in spec.columns else "raw_json" for name in spec.source_columns
    ]
    dfs = table.read_declared(labels), convert_rows(
        raw, spec, columns=(*hash_cols, label_col)
    )
    digest_jobs = (
        df.groupBy(label_col).agg(set_hash(*hash_cols)).collect for df in dfs
    )
    stored_digests, source_digests = map(
        dict, run_concurrently(table.spark, *digest_jobs)
    )
    return [
        label
        for label in labels
        if stored_digests.get(label) != source_digests.get(label)
    ]
