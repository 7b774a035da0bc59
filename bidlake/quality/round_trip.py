"""Check that each page's flattened columns match its stored JSON.

Expected values are recomputed from `raw_json` using the conversion rules. The comparison is
null-safe: two nulls match, while a null and a non-null value do not.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from bidlake.operators.ordering import first_per_group
from bidlake.operators.reuse import with_pushdown_barrier, shared
from bidlake.plans.conversion import field_value, with_parsed_json
from bidlake.plans.specs import KEY, TableSpec

MAX_EXAMPLES = 5


def _with_expected(pages_df: DataFrame, spec: TableSpec) -> DataFrame:
    expected_columns = {
        f"expected_{field.column}": field_value(field) for field in spec.fields
    }
    return with_parsed_json(pages_df).withColumns(expected_columns)


def _mismatch_expr(column: str) -> str:
    return f"{column} IS DISTINCT FROM expected_{column}"


def with_bad_columns(pages_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return each page's key, raw JSON and sorted mismatched column names (`bad_columns`)."""
    columns = sorted(field.column for field in spec.fields)
    checks_sql = ", ".join(
        f"IF({_mismatch_expr(column)}, '{column}', NULL)" for column in columns
    )
    bad_columns = f"array_compact(array({checks_sql})) AS bad_columns"
    return with_pushdown_barrier(
        _with_expected(pages_df, spec).selectExpr(KEY, bad_columns, "raw_json")
    )


def mismatches_by_column(pages_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count mismatches per flattened column across all pages in a single global aggregation."""
    stat_exprs = (f"""struct(
            '{field.column}' AS column_name,
            count(*) AS rows_checked,
            count_if({_mismatch_expr(field.column)}) AS mismatches,
            count_if(isnull({field.column}) <> isnull(expected_{field.column})) AS one_sided_nulls
        )""" for field in spec.fields)
    totals_df = _with_expected(pages_df, spec).selectExpr(
        f"array({', '.join(stat_exprs)}) AS figures"
    )
    return totals_df.selectExpr(f"'{spec.name}' AS table_name", "inline(figures)")


def mismatch_examples(
    pages_df: DataFrame, spec: TableSpec, count: int = MAX_EXAMPLES
) -> DataFrame:
    """Return the first `count` mismatched pages in key order, each with table-level totals."""
    checked_df = with_bad_columns(pages_df, spec).selectExpr(
        f"'{spec.name}' AS table_name",
        KEY,
        "bad_columns",
        "IF(size(bad_columns) > 0, raw_json, NULL) AS raw_json",
    )
    checked_df = shared(checked_df, KEY)
    totals_df = checked_df.groupBy("table_name").agg(
        expr("count_if(size(bad_columns) = 0) AS clean_rows"),
        expr("sum(size(bad_columns)) AS total_mismatches"),
    )
    examples_df = first_per_group(
        checked_df.filter("size(bad_columns) > 0"), ["table_name"], [KEY], count
    )
    return examples_df.drop("place").join(totals_df, "table_name")
