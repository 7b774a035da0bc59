"""Read and write CSV and JSON Lines landing folders losslessly, without schema inference."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from bidlake.sources.locations import PathLike, file_writer

CSV = "csv"
JSONL = "jsonl"

# RFC 4180 quoting. Empty strings are written as "" and nulls as unquoted empty fields.
_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Multiline CSV is not splittable, so keep each file small enough for a single task.
ROWS_PER_TEXT_FILE = 500_000


def write_landing(df: DataFrame, folder: PathLike, file_format: str) -> None:
    """Write a DataFrame to a new folder as CSV or JSON Lines files."""
    writer = file_writer(df).option("maxRecordsPerFile", ROWS_PER_TEXT_FILE)
    if file_format == CSV:
        writer.options(**_CSV_DIALECT, lineSep="\n").csv(str(folder))
    elif file_format == JSONL:
        writer.option("ignoreNullFields", "false").json(str(folder))
    else:
        raise ValueError(f"unknown landing format {file_format!r}")


def read_landing(
    spark: SparkSession, folder: PathLike, file_format: str, schema: str
) -> DataFrame:
    """Read a landing folder with an explicit schema. Malformed records fail the job."""
    if file_format == CSV:
        return _read_csv(spark, str(folder), StructType.fromDDL(schema))
    if file_format == JSONL:
        return spark.read.schema(schema).json(str(folder), mode="FAILFAST")
    raise ValueError(f"unknown landing format {file_format!r}")


def _read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read CSV files, resolving columns by name. All files must have the same header."""
    options = {**_CSV_DIALECT, "multiLine": "true", "mode": "FAILFAST", "lineSep": "\n"}
    header = spark.read.options(**options).csv(folder).columns
    if header and header[-1].endswith("\r"):
        del options["lineSep"]
        header = spark.read.options(**options).csv(folder).columns
    if missing_columns := [name for name in schema.names if name not in header]:
        raise ValueError(f"the header of {folder} lacks the columns {missing_columns}")
    file_schema = StructType()
    for name in header:
        file_schema.add(
            name, schema[name].dataType if name in schema.names else "string"
        )
    # Spark reads a field that equals `nullValue` as null even if it is quoted. With a random
    # sentinel value, only unquoted empty fields become null and "" stays an empty string.
    reader = spark.read.schema(file_schema).options(**options, enforceSchema="false")
    return reader.csv(folder, nullValue=uuid.uuid4().hex).select(*schema.names)
