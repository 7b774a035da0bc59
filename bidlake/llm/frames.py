"""DataFrame helpers shared by the operators.

A documents table has `doc_id` and `text` columns. Neither has to be unique or non-null: together
they form a composite key, so rows that only share an id stay distinct, and exact duplicate rows
get identical results. Other columns pass through unchanged regardless of name, except that an
operator's outputs replace columns of the same name.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnull,
    lit,
    lpad,
    make_valid_utf8,
    struct,
    unhex,
    xxhash64,
    zeroifnull,
)

from bidlake.operators.joins import lookup_join
from bidlake.sources.scratch import materialize

DOCUMENT_KEY = ("doc_id", "text_hash")


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{directory}/{name}.parquet")


def text_or_empty(column: Column | str = "text") -> Column:
    """Cast a column to string, replacing null with an empty string."""
    column = col(column) if isinstance(column, str) else column
    return coalesce(column.cast("string"), lit(""))


def valid_utf8_text(column: Column | str = "text") -> Column:
    """Like `text_or_empty`, but replace invalid UTF-8 with U+FFFD so the text is safe to decode."""
    return make_valid_utf8(text_or_empty(column))


def eight_bytes(number: Column) -> Column:
    return unhex(lpad(F.hex(zeroifnull(number)), 16, "0"))


def document_key() -> list[Column]:
    return [
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    ]


def document_sort_key(*secondary_keys: str) -> Column:
    """Return a struct that sorts by document key, null ids last, then by `secondary_keys`."""
    return struct(
        isnull("doc_id").alias("no_id"), *DOCUMENT_KEY, *secondary_keys
    ).alias("place")


def pack_documents(documents: DataFrame) -> DataFrame:
    """Select the document key and nest all columns in a `row` struct to avoid name collisions."""
    return documents.select(*document_key(), struct("*").alias("row"))


def join_on_document_key(documents: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Join the packed documents to `lookup_df`, which has at most one row per document key."""
    return lookup_join(pack_documents(documents), lookup_df, DOCUMENT_KEY)


def unpack_documents(
    df: DataFrame, outputs: Mapping[str, Column] | None = None
) -> DataFrame:
    """Expand the `row` struct. Each output replaces the column of the same name or is appended."""
    # Evaluate the outputs first so they cannot resolve to a same-named column from `row`.
    df = df.select(
        "row", *(column.alias(name) for name, column in (outputs or {}).items())
    )
    output_cols = {name: df[name] for name in outputs or ()}
    field_names = df.schema["row"].dataType.names
    row_cols = [
        output_cols.pop(name.lower(), df["row"][name]).alias(name)
        for name in field_names
    ]
    return df.select(*row_cols, *output_cols.values())


def with_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of `struct_col` as top-level columns."""
    df = df.select(struct("*").alias("row"), struct_col.alias("record"))
    field_names = df.schema["record"].dataType.names
    return unpack_documents(df, {name: col("record")[name] for name in field_names})


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def settled(df: DataFrame, name: str) -> DataFrame:
    """Materialize the result of a large shuffle and trigger cleanup of its shuffle files.

    Spark deletes shuffle files after garbage collection on the driver JVM, which it only requests
    every 30 minutes. Without an explicit GC, disk usage would accumulate across successive steps.
    """
    materialized_df = materialize(df, name)
    # The scheduler holds a reference to its last job until another one has run.
    materialized_df.isEmpty()
    df.sparkSession._jvm.System.gc()
    return materialized_df
