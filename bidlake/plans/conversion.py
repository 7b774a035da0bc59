"""Convert raw rows: flatten JSON, parse timestamps, tag states and add partition labels.

The plan is one narrow stage with a single JSON parse per row, for both batch and streaming.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws

from bidlake.functions import times
from bidlake.functions.json_text import json_members
from bidlake.functions.numbers import cast_text
from bidlake.operators.reuse import with_pushdown_barrier
from bidlake.operators.state_tagging import StateDictionary
from bidlake.plans.specs import (
    KEY,
    PARSED_SUFFIX,
    PERIOD_LABEL,
    TEST_KEY,
    YEAR_LABEL,
    JsonField,
    TableSpec,
)

MEMBERS = "members"


def is_valid_record() -> Column:
    """Return a predicate that excludes rows with a null key and the scraper's test row."""
    return col(KEY) != TEST_KEY


@cache
def _parse_page_json() -> Column:
    return json_members("raw_json")


def with_parsed_json(pages: DataFrame) -> DataFrame:
    """Return raw or converted pages with JSON text in `raw_json` and parsed JSON in `members`."""
    return pages.withColumnRenamed("details_json", "raw_json").withColumn(
        MEMBERS, _parse_page_json()
    )


@cache
def field_text(field: JsonField) -> Column:
    """Extract a field's raw text from the output of `with_parsed_json`."""
    return col(MEMBERS)[field.key]


@cache
def field_value(field: JsonField) -> Column:
    """Extract a field from the output of `with_parsed_json` and cast it to its column type."""
    return cast_text(field_text(field), field.kind)


def flatten(pages: DataFrame, fields: Iterable[JsonField]) -> DataFrame:
    """Add `members` and a typed column per field. Rows with malformed JSON are kept with nulls."""
    return with_parsed_json(pages).withColumns(
        {field.column: field_value(field) for field in fields}
    )


@cache
def publication_time(spec: TableSpec) -> Column:
    """Parse a record's publication timestamp from its converted columns."""
    if spec.published_column is None:
        raise ValueError(
            f"{spec.name} has only a year, so it has no publication time or quarter"
        )
    text = col(spec.published_column)
    return times.portal_time(
        times.strip_offset(text) if spec.published_has_offset else text
    )


def state_text(spec: TableSpec) -> Column:
    """Concatenate the columns used for state tagging."""
    return concat_ws(" ", *spec.state_columns)


@cache
def _parsed_times(spec: TableSpec) -> dict[str, Column]:
    columns = {
        name + PARSED_SUFFIX: times.portal_time(name) for name in spec.portal_times
    }
    return columns | {
        name + PARSED_SUFFIX: times.scrape_time(name) for name in spec.scrape_times
    }


def _with_year(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Add `published_at` and `year`, reusing an already parsed timestamp when available."""
    published_at = publication_time(spec)
    if (parsed_col := spec.published_column + PARSED_SUFFIX) in rows.columns:
        published_at = coalesce(parsed_col, published_at)
    rows = rows.withColumn("published_at", published_at)
    return rows.withColumn("year", F.expr("bigint(year(published_at))"))


def _required_columns(spec: TableSpec, columns: Iterable[str]) -> set[str]:
    """Return `columns` plus the converted columns they depend on."""
    required = set(columns)
    if required & {"year", YEAR_LABEL, PERIOD_LABEL}:
        required |= {"year", spec.published_column}
    if "state" in required:
        required.update(spec.state_columns)
    return required


def convert_rows(
    rows: DataFrame,
    spec: TableSpec,
    dictionary: StateDictionary | None = None,
    columns: Sequence[str] = (),
) -> DataFrame:
    """Convert raw rows, producing one output row per input row.

    Args:
        rows: raw rows of the table; may include extra pass-through columns.
        dictionary: required only if `state` is requested.
        columns: output columns; defaults to all converted columns and the year label.
    """
    columns = columns or (*spec.columns, YEAR_LABEL)
    required = _required_columns(spec, columns)
    if spec.fields:
        rows = flatten(
            rows, [field for field in spec.fields if field.column in required]
        )
    if timestamps := {
        name: expr for name, expr in _parsed_times(spec).items() if name in required
    }:
        rows = rows.withColumns(timestamps)
    if "year" in required and spec.published_column:
        rows = _with_year(rows, spec)
    if "state" in required:
        rows = dictionary.tag(rows, state_text(spec))
    if YEAR_LABEL in required:
        rows = rows.withColumn(YEAR_LABEL, times.year_label(col("year")))
    if PERIOD_LABEL in required:
        rows = rows.withColumn(PERIOD_LABEL, times.quarter_label(col("published_at")))
    return rows.selectExpr(*columns)


def filter_raw_rows(
    rows: DataFrame, spec: TableSpec, filter_col: str, condition: Column
) -> DataFrame:
    """Filter raw rows on the converted `filter_col`, without computing unrelated columns."""
    converted_df = convert_rows(
        rows.selectExpr("*", "struct(*) AS raw"), spec, columns=(filter_col, "raw")
    )
    return with_pushdown_barrier(converted_df).filter(condition).select("raw.*")
