"""Read a scraper's SQLite snapshot in parallel, partitioned by rowid range.

The file must be mounted at the same path on every executor, and must not change.
"""

from __future__ import annotations

import math
import sqlite3
from collections.abc import Iterator
from contextlib import closing
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

SUFFIXES = ("db", "sqlite")
BYTES_PER_TASK = 128 << 20
ROWS_PER_BATCH = 5_000


def _connect(path: Path) -> closing[sqlite3.Connection]:
    connection = sqlite3.connect(f"{path.as_uri()}?immutable=1", uri=True)
    connection.text_factory = lambda raw: raw.decode(errors="replace")
    return closing(connection)


def find_snapshot(folder: Path, table: str) -> Path | None:
    """Return the first SQLite file in the folder that contains the table, or None."""
    for path in sorted(
        path for suffix in SUFFIXES for path in folder.glob(f"*.{suffix}")
    ):
        with _connect(path) as connection:
            if connection.execute(
                "SELECT 1 FROM pragma_table_info(?)", [table]
            ).fetchone():
                return path
    return None


def read_snapshot(
    spark: SparkSession, path: Path, table: str, schema: str
) -> DataFrame:
    """Read a table with `schema`. SQLite does not enforce types, so failed casts become null."""
    fields = StructType.fromDDL(schema)
    columns = fields.names
    with _connect(path) as connection:
        query = f"SELECT (SELECT min(rowid) FROM `{table}`), (SELECT max(rowid) FROM `{table}`)"
        min_id, max_id = (bound or 0 for bound in connection.execute(query).fetchone())
    num_tasks = max(
        path.stat().st_size // BYTES_PER_TASK, spark.sparkContext.defaultParallelism
    )
    stride = math.ceil((max_id - min_id + 1) / num_tasks)
    select_list = ", ".join(f"CAST(`{name}` AS TEXT)" for name in columns)
    range_query = f"SELECT {select_list} FROM `{table}` WHERE rowid BETWEEN ? AND ?"

    def read_ranges(range_starts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with _connect(path) as connection:
            for start in (
                start for batch in range_starts for start in batch["id"].to_pylist()
            ):
                cursor = connection.execute(
                    range_query, [start, min(start + stride - 1, max_id)]
                )
                while rows := cursor.fetchmany(ROWS_PER_BATCH):
                    yield pa.record_batch(
                        [pa.array(c, pa.string()) for c in zip(*rows)], columns
                    )

    ranges_df = spark.range(min_id, max_id + 1, stride, num_tasks)
    raw_df = ranges_df.mapInArrow(
        read_ranges, ", ".join(f"{name} string" for name in columns)
    )
    return raw_df.select(
        *(col(field.name).try_cast(field.dataType) for field in fields)
    )
