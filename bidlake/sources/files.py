"""Work on the bytes of many files, spread over tasks and streamed in bounded memory."""

from __future__ import annotations

import hashlib
import posixpath
import re
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLOCK_BYTES = 4 << 20
BYTES_PER_TASK = 1 << 30
# What a file of unknown size is taken to weigh.
DEFAULT_FILE_BYTES = 128 << 20

# Hadoop's names for stores that Arrow knows under another scheme.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def _resolve_uri(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    scheme, authority, path = re.fullmatch(
        r"(\w+):(?://([^/]*))?(.*)", uri, re.DOTALL
    ).groups()
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), path
    store, root = arrow_fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority or ''}/"
    )
    return store, root.rstrip("/") + path


def read_blocks(uri: str) -> Iterator[bytes]:
    """A file's bytes, a few megabytes at a time."""
    store, path = _resolve_uri(uri)
    with store.open_input_stream(path, compression=None) as stream:
        while block := stream.read(BLOCK_BYTES):
            yield block


@contextmanager
def new_file(uri: str) -> Iterator[pa.NativeFile]:
    """Write a file from a task. It gets its name only when complete, so a retry is harmless."""
    store, path = _resolve_uri(uri)
    folder = posixpath.dirname(path)
    unfinished = f"{folder}/.{uuid.uuid4().hex}.tmp"
    store.create_dir(folder)
    with store.open_output_stream(unfinished, compression=None) as stream:
        yield stream
    store.move(unfinished, path)


def _read_task_count(files: DataFrame) -> int:
    """How many tasks it takes to read the files whole, going by their `size_bytes` if listed."""
    size = (
        col("size_bytes") if "size_bytes" in files.columns else lit(DEFAULT_FILE_BYTES)
    )
    return (files.agg(F.sum(size)).first()[0] or 0) // BYTES_PER_TASK


def _map_files(
    files: DataFrame, work: Callable[[dict], dict], added: str, tasks: int = 0
) -> DataFrame:
    """Set the columns that `work` returns for each row; the rows name a file in `uri`."""
    files = files.drop(*StructType.fromDDL(added).names)
    schema = StructType(files.schema.fields + StructType.fromDDL(added).fields)
    arrow_schema = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = [row | work(row) for row in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist(done, arrow_schema)

    # The rows are tiny and the work is not, so the task count must not follow their size.
    tasks = max(tasks, files.sparkSession.sparkContext.defaultParallelism)
    return files.repartition(tasks, "uri").mapInArrow(run, schema)


def _hash_file(file: dict) -> dict:
    store, path = _resolve_uri(file["uri"])
    if not store.get_file_info(path).is_file:
        return {}
    digest, size = hashlib.sha256(), 0
    for block in read_blocks(file["uri"]):
        digest.update(block)
        size += len(block)
    return {"size_bytes": size, "sha256": digest.hexdigest()}


def with_hashes(files: DataFrame) -> DataFrame:
    """Add each file's `size_bytes` and `sha256`; both are null if the file is absent."""
    return _map_files(
        files, _hash_file, "size_bytes bigint, sha256 string", _read_task_count(files)
    )


def read_footer(uri: str) -> pq.FileMetaData:
    """A Parquet file's footer."""
    store, path = _resolve_uri(uri)
    return pq.read_metadata(path, filesystem=store)


def _summarize_footer(file: dict) -> dict:
    footer = read_footer(file["uri"])
    groups = [footer.row_group(number) for number in range(footer.num_row_groups)]
    codecs = {
        group.column(n).compression
        for group in groups
        for n in range(group.num_columns)
    }
    layout = ", ".join(
        f"{field.name} {field.type}" for field in footer.schema.to_arrow_schema()
    )
    # Engines file their own notes under names with a dot or a colon.
    entries = [
        (name.decode(), value.decode(errors="replace"))
        for name, value in (footer.metadata or {}).items()
        if re.fullmatch(rb"\w+", name)
    ]
    codec = ",".join(sorted(codecs))
    return {
        "row_count": footer.num_rows,
        "codec": codec,
        "layout": layout,
        "entries": entries,
    }


def with_footers(files: DataFrame) -> DataFrame:
    """Add what each Parquet footer says: `row_count`, `codec`, column `layout` and `entries`."""
    added = "row_count bigint, codec string, layout string, entries map<string, string>"
    return _map_files(files, _summarize_footer, added)


def with_hashes_and_rows(files: DataFrame) -> DataFrame:
    """Add each Parquet file's `row_count`, `size_bytes`, `sha256` and `entries` in one visit."""
    added = "row_count bigint, size_bytes bigint, sha256 string, entries map<string, string>"
    return _map_files(
        files,
        lambda f: _summarize_footer(f) | _hash_file(f),
        added,
        _read_task_count(files),
    )


def _copy_file(file: dict) -> dict:
    with new_file(file["target_uri"]) as target:
        written = sum(target.write(block) for block in read_blocks(file["uri"]))
    return {"copied_bytes": written}


def copy_files(files: DataFrame) -> int:
    """Copy each `uri` to its `target_uri` byte for byte, and return the bytes copied."""
    copied = _map_files(
        files, _copy_file, "copied_bytes bigint", _read_task_count(files)
    )
    return copied.agg(F.sum("copied_bytes")).first()[0] or 0
