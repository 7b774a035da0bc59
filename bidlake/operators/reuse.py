"""Prevent Catalyst from recomputing expensive work, without caching or materializing."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Return the same rows behind a barrier that blocks predicate pushdown.

    Catalyst pushes a filter below a projection by inlining the column expressions, so
    `buyer IS NOT NULL AND value > 0` would parse a page's JSON several times. A generator blocks
    this. It also blocks column pruning, so select the required columns first.
    """
    return df.selectExpr("inline(array(struct(*)))")


def shared(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Return the same rows behind a single shuffle that all branches of a query reuse.

    Otherwise each branch would recompute its own pruned copy of the plan. The shuffle is keyed
    on `partition_cols`, which should be nearly unique. Reuse only applies within one action;
    materialize data that several actions need.
    """
    packed_df = df.selectExpr(
        f"hash({', '.join(partition_cols)}) AS slot", "struct(*) AS row"
    )
    return packed_df.hint("rebalance", "slot").selectExpr("inline(array(row))")


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
