"""Promote JSON keys to top-level columns, backfilled from the raw JSON stored in each row."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from bidlake.dataset.convert import build_table
from bidlake.functions.numbers import AMOUNT
from bidlake.plans.conversion import MEMBERS, flatten
from bidlake.plans.specs import AOC_DETAILS, KEY, YEAR_LABEL, JsonField
from bidlake.sources.locations import PathLike
from bidlake.sources.tree import ConvertedTable

# Fields that the portal added to its award pages after the flattened schema was defined.
NEWER_AWARD_FIELDS = (
    JsonField("Estimated Value (Rs.)", "estimated_value", AMOUNT),
    JsonField("Remarks", "remarks"),
)


def add_json_columns(table: ConvertedTable, fields: Sequence[JsonField]) -> None:
    """Rewrite the table with a column for each JSON field. The original source is not needed.

    Columns added by an earlier call are recomputed; declared columns cannot be replaced.
    """
    if not table.spec.fields:
        raise ValueError(f"{table.spec.name} keeps no JSON to take columns from")
    reserved_names = {
        *table.spec.columns,
        *table.spec.source_columns,
        table.label_column,
        MEMBERS,
    }
    for field in fields:
        if field.column in reserved_names or not re.fullmatch(
            r"[a-z][a-z0-9_]*", field.column
        ):
            raise ValueError(
                f"{field.column!r} cannot name a new column of {table.spec.name}"
            )
    table.finish_pending()
    flattened = flatten(table.read_all_columns(), fields).drop(MEMBERS)
    table.rewrite(dict.fromkeys(table.labels(), 0), flattened)


def promote_json_key(
    spark: SparkSession,
    source_dir: PathLike,
    fields: Sequence[JsonField] = NEWER_AWARD_FIELDS,
) -> DataFrame:
    """Convert the award details, add the JSON fields to the table, and return the new columns."""
    table = build_table(spark, source_dir, AOC_DETAILS)
    add_json_columns(table, fields)
    added_schema = ", ".join(f"{field.column} {field.sql_type}" for field in fields)
    df = table.read(schema=f"{AOC_DETAILS.schema}, {added_schema}")
    return df.select(
        KEY, YEAR_LABEL, "contract_value", *(field.column for field in fields)
    )
