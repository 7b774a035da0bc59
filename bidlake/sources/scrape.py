"""Read a folder of raw tables using their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from bidlake.functions.hashing import set_hash
from bidlake.operators.state_tagging import StateDictionary
from bidlake.plans.conversion import is_valid_record
from bidlake.plans.specs import SOURCE_SCHEMAS
from bidlake.sources.landing import CSV, JSONL, read_landing
from bidlake.sources.locations import Location, PathLike
from bidlake.sources.sqlite import find_snapshot, read_snapshot

DICTIONARY_DOCUMENT = "states.json"

# Spark's minimum input split size is 4 MB. Parsing is much slower than scanning, so a far
# smaller split is enough to keep a task busy.
SCAN_BYTES_PER_TASK = 4 << 20
PARSE_BYTES_PER_TASK = 256 << 10


class Scrape:
    """Reads raw tables from the file or folder `<name>.parquet`, `<name>.jsonl` or `<name>.csv`.

    Falls back to looking for the table in the folder's SQLite files, `*.db` or `*.sqlite`.
    The state dictionary comes from `states.json`, or the `state_names` and `state_synonyms` tables.
    """

    def __init__(self, spark: SparkSession, folder: PathLike):
        self.spark = spark
        self.folder = Location.of(spark, folder)
        self.dictionary = StateDictionary(self._dictionary_tables)

    def _find(self, name: str) -> Location | None:
        for suffix in ("parquet", JSONL, CSV):
            if (candidate := self.folder / f"{name}.{suffix}").exists():
                return candidate
        if (local_dir := self.folder.local_path) and (
            snapshot := find_snapshot(local_dir, name)
        ):
            return self.folder / snapshot.name
        return None

    def holds(self, name: str) -> bool:
        return self._find(name) is not None

    def location(self, name: str) -> Location:
        if (location := self._find(name)) is None:
            raise FileNotFoundError(f"{self.folder} holds no table named {name}")
        return location

    def stamp(self, name: str) -> str:
        """Fingerprint a table's file sizes and modification times for change detection."""
        location = self.location(name)
        if not location.is_folder():
            return f"{location}|{location.stamp()}"
        files = self.spark.read.format("binaryFile").load(
            str(location), recursiveFileLookup=True
        )
        return files.agg(set_hash("path", "length", "modificationTime")).first()[0]

    def table(self, name: str) -> DataFrame:
        """Read all raw rows of a table."""
        location = self.location(name)
        schema = SOURCE_SCHEMAS[name]
        suffix = location.name.rpartition(".")[2]
        if suffix == "parquet":
            return self.spark.read.schema(schema).parquet(str(location))
        if suffix in (JSONL, CSV):
            return read_landing(self.spark, location, suffix, schema)
        return read_snapshot(self.spark, location.local_path, name, schema)

    def kept(self, name: str) -> DataFrame:
        """Read the valid records of a table. The filter is pushed down to the scan."""
        return self.table(name).filter(is_valid_record())

    def for_parsing(self, name: str) -> DataFrame:
        """Read the valid records, repartitioning if a single small file would leave cores idle."""
        valid_df = self.kept(name)
        location = self.location(name)
        size = 0 if location.is_folder() else location.file_size()
        parse_tasks = min(
            size // PARSE_BYTES_PER_TASK, self.spark.sparkContext.defaultParallelism
        )
        scan_tasks = size // SCAN_BYTES_PER_TASK + 1
        return (
            valid_df.repartition(parse_tasks)
            if parse_tasks > 2 * scan_tasks
            else valid_df
        )

    def _dictionary_tables(self) -> tuple[DataFrame, DataFrame]:
        if (json_path := self.folder / DICTIONARY_DOCUMENT).exists():
            return read_dictionary_document(self.spark, json_path)
        return self.table("state_names"), self.table("state_synonyms")


def read_dictionary_document(
    spark: SparkSession, path: PathLike
) -> tuple[DataFrame, DataFrame]:
    """Read the state name and synonym tables from one JSON document, preserving its order.

    Example: `{"states": {"Zeo": {"code": "ZE", "type": "ut"}}, "synonyms": {"ZO": "Zeo"}}`.
    """
    schema = "states map<string, struct<code string, type string>>, synonyms map<string, string>"
    document_df = spark.read.schema(schema).json(
        str(path), multiLine=True, mode="FAILFAST"
    )
    list_pos = "bigint(pos + 1) AS list_pos"
    names_df = document_df.select(posexplode("states")).selectExpr(
        "key AS state_name",
        "value.code AS state_code",
        "value.type AS state_type",
        list_pos,
    )
    synonyms_df = document_df.select(posexplode("synonyms")).selectExpr(
        "key AS spelling", "value AS state_name", list_pos
    )
    return names_df, synonyms_df
