"""Helpers to compare a report with its DuckDB reference query and inspect its executed plan."""

from __future__ import annotations

import contextlib
import io
import math
import re
from collections.abc import Callable
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from bidlake.plans.cross_check import PARTIAL_MARKER, cross_check_sql
from bidlake.plans.specs import SOURCE_SCHEMAS


def run_duckdb(sql: str, data_dir: Path | str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SOURCE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def _normalize_type(dtype: pa.DataType) -> str:
    return (
        f"list of {_normalize_type(dtype.value_type)}"
        if pa.types.is_list(dtype)
        else str(dtype)
    )


def sorted_rows(table: pa.Table) -> list[tuple]:
    """Return the rows as sorted tuples.

    Timestamps are cast to integers because Python cannot represent year 0. Float columns come
    last in the sort key because they are inexact.
    """
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]
    order = sorted(
        range(len(columns)), key=lambda i: pa.types.is_floating(columns[i].type)
    )
    rows = zip(*(column.to_pylist() for column in columns))
    return sorted(rows, key=lambda row: [(row[i] is not None, row[i]) for i in order])


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    assert [(f.name, _normalize_type(f.type)) for f in actual.schema] == [
        (f.name, _normalize_type(f.type)) for f in expected.schema
    ], f"{actual.schema}\nagainst\n{expected.schema}"
    for actual_row, expected_row in zip(sorted_rows(actual), sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row}\nagainst\n{expected_row}"
    assert actual.num_rows == expected.num_rows


def assert_matches_sql(
    result_df: DataFrame, report: Callable, data_dir: Path | str
) -> pa.Table:
    """Assert that `result_df` matches the reference SQL for `report` and return the full result."""
    actual = result_df.toArrow()
    sql = cross_check_sql(report)
    expected = run_duckdb(sql, data_dir)
    projected = (
        actual.select(expected.column_names) if PARTIAL_MARKER in sql else actual
    )
    assert_same_table(projected, expected)
    return actual


def executed_plan(df: DataFrame) -> str:
    """Execute `df` and return the details of each operator in its final physical plan."""
    df.toArrow()
    with contextlib.redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    plan_tree, *details = re.split(r"\n\n+(?=\(\d+\) )", stdout.getvalue())
    executed_ids = set(
        re.findall(r"\(\d+\)", plan_tree.partition("== Initial Plan ==")[0])
    )
    return "\n".join(detail for detail in details if detail.split()[0] in executed_ids)
