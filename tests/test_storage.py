"""Tests for partitioned tables, Parquet writers, and scratch storage."""

from __future__ import annotations

import random
import shutil
import weakref
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bidlake.sources import writers
from bidlake.sources.locations import Location
from bidlake.sources.partitioned import PartitionedTable
from bidlake.sources.provenance import read_provenance, write_provenance
from bidlake.sources.scratch import materialize, scratch_folder, temporary_table
from bidlake.sources.writers import FileFormat
from tests.builders import file_contents, make_df

COLUMNS = "key string, label string"
OLD = [("a", "1"), ("b", "2"), ("c", "3")]


@pytest.fixture
def table(spark, here) -> PartitionedTable:
    table = PartitionedTable(here / "my table", "label")
    table.replace([], make_df(spark, OLD, COLUMNS), FileFormat())
    return table


def test_read_keeps_partition_values_as_strings_and_merges_schemas(spark, table):
    wider_df = make_df(spark, [(5, "d", "007")], "n int, key string, label string")
    table.replace([], wider_df, FileFormat())
    rows = table.read().select("key", "label", "n").collect()
    assert sorted(rows) == [(*row, None) for row in OLD] + [("d", "007", 5)]


def test_read_prunes_unselected_partitions(table, tmp_path):
    (tmp_path / "my table/label=2/broken.parquet").write_bytes(b"not Parquet")
    assert table.read(["1", "absent"]).collect() == [("a", "1")]
    assert table.read(["absent"], "key string").collect() == []


def test_only_data_files_are_listed(table, tmp_path):
    for name in (".hidden.parquet", "_marker.parquet", "half.parquet.tmp", "notes.txt"):
        (tmp_path / "my table/label=1" / name).write_bytes(b"junk")
    assert sorted(row.label for row in table.data_files().collect()) == ["1", "2", "3"]
    assert sorted(table.read().collect()) == OLD


def fail_after_moves(max_moves: int, patch: pytest.MonkeyPatch) -> None:
    original_move = Location.move_to
    remaining_moves = iter(range(max_moves))

    def move_or_interrupt(source, target):
        if next(remaining_moves, None) is None:
            raise KeyboardInterrupt
        original_move(source, target)

    patch.setattr(Location, "move_to", move_or_interrupt)


@pytest.mark.parametrize("moves_before_stop", range(5))
def test_replace_is_atomic_when_interrupted(
    spark, table, monkeypatch, moves_before_stop
):
    df = make_df(spark, [("x", "1"), ("y", "4")], COLUMNS)
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        fail_after_moves(moves_before_stop, patch)
        table.replace(["1", "2"], df, FileFormat(), "v2")
    expected = [("c", "3"), ("x", "1"), ("y", "4")]
    assert sorted(table.read().collect()) == expected
    assert table.has_applied("v2")
    assert table.folders() == {label: table.folder(label) for label in "134"}
    assert sorted(table.read().collect()) == expected


@pytest.mark.parametrize("moves_before_stop", range(4))
def test_append_is_atomic_when_interrupted(
    spark, table, monkeypatch, moves_before_stop
):
    new_rows = [("x", "1"), ("y", "2"), ("z", "4")]
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        fail_after_moves(moves_before_stop, patch)
        table.append(make_df(spark, new_rows, COLUMNS), FileFormat(), "more")
    assert sorted(table.read().collect()) == OLD + new_rows
    assert (
        table.has_applied("more") and sorted(table.read().collect()) == OLD + new_rows
    )


def test_expire_only_deletes_replaced_partitions_written_by_this_run(table, tmp_path):
    def get_replaced_labels() -> list[str]:
        return sorted(row.label for row in table.replaced_files().collect())

    shutil.copytree(tmp_path / "my table/label=1", tmp_path / "my table/label=found")
    (tmp_path / "my table/label=2/notes.txt").write_text("added by somebody else")
    table.drop(["1", "2", "found"])
    table.expire(timedelta(hours=1))
    assert get_replaced_labels() == ["1", "2", "found"]
    table.expire(timedelta(0))
    assert get_replaced_labels() == ["2", "found"] and table.read().collect() == [
        ("c", "3")
    ]


def test_failed_write_preserves_table_and_leaves_no_staged_files(
    spark, table, tmp_path
):
    failing_df = spark.range(1).selectExpr(
        "string(raise_error('disk full')) AS key", "'1' AS label"
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace(["1"], failing_df, FileFormat())
    assert sorted(table.read().collect()) == OLD
    assert not list((tmp_path / "my table/_staging").rglob("*.parquet"))


def test_dropped_partitions_are_soft_deleted(table, tmp_path):
    table.drop(["1"])
    assert table.labels() == ["2", "3"]
    (superseded_file,) = (tmp_path / "my table/_superseded").rglob("*.parquet")
    assert pq.ParquetFile(superseded_file).read().to_pylist() == [{"key": "a"}]


@pytest.mark.parametrize("level", [0, 23])
def test_rejects_out_of_range_zstd_level(level):
    with pytest.raises(ValueError, match="ZSTD level"):
        FileFormat(level)


@pytest.mark.parametrize("order_by", [None, "key"])
def test_higher_compression_level_reduces_file_size(spark, here, tmp_path, order_by):
    rng = random.Random(1)
    texts = [
        " ".join(rng.choices(["road", "roof", "pump", "pipe"], k=40))
        for _ in range(2000)
    ]
    df = make_df(spark, [(text, "1") for text in texts], COLUMNS)
    sizes = []
    for level in (None, 1, 15):
        PartitionedTable(here / str(level), "label").write(
            df, FileFormat(level, order_by)
        )
        sizes.append(sum(map(len, file_contents(tmp_path / str(level)).values())))
    assert sizes[0] > sizes[1] > sizes[2]


def test_sorted_write_is_deterministic(spark, here, tmp_path, configure):
    rows = [(f"k{n % 4000}", n % 7 or None, str(n % 2)) for n in range(9000)]
    rows += [("copy", 1, "0")] * 4500
    layouts = {"few": ("2", "10000"), "many": ("11", "77")}
    for name, (partitions, batch_size) in layouts.items():
        configure(
            {
                "spark.sql.shuffle.partitions": partitions,
                "spark.sql.execution.arrow.maxRecordsPerBatch": batch_size,
            }
        )
        random.Random(name).shuffle(rows)
        df = make_df(spark, rows, "key string, n int, label string").repartition(
            int(partitions)
        )
        PartitionedTable(here / name, "label").write(df, FileFormat(3, "key"))
    assert file_contents(tmp_path / "few") == file_contents(tmp_path / "many")

    keys = [
        pq.ParquetFile(p).read()["key"].to_pylist()
        for p in (tmp_path / "few").glob("*/*")
    ]
    assert all(file_keys == sorted(file_keys) for file_keys in keys)
    assert sorted(sum(keys, [])) == sorted(key for key, _, _ in rows)
    assert max(file_keys.count("copy") for file_keys in keys) < 4500


def test_large_sorted_files_are_written_by_separate_tasks(spark, here, monkeypatch):
    captured_dfs = []
    monkeypatch.setattr(
        writers, "encode_files", lambda df, *_: captured_dfs.append(df) or df
    )
    monkeypatch.setattr(writers, "ORDERED_ROWS_PER_FILE", 1000)
    label_expr = "string(IF(id < 20000, 0, id DIV 10)) AS label"
    df = spark.range(20_300).selectExpr("string(id) AS key", label_expr)
    writers.write_partitions(df, here, "label", FileFormat(3, "key"))
    counts_df = (
        captured_dfs[0]
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
    )
    rows_per_task = [count for _, count in counts_df.collect()]
    assert sum(rows_per_task) == 20_300 and max(rows_per_task) < 1500


def test_high_zstd_level_splits_large_partition_into_smaller_files(
    spark, here, tmp_path
):
    df = spark.range(1_200_000).selectExpr(
        "id DIV 500 AS key", "id % 500 AS n", "'1' AS label"
    )
    writers.write_partitions(df, here, "label", FileFormat(22, "key"))
    rows_per_file = [
        pq.read_metadata(path).num_rows for path in tmp_path.glob("*/*.parquet")
    ]
    assert sum(rows_per_file) == 1_200_000 and max(rows_per_file) < 110_000


def test_row_groups_are_independent_of_input_batch_boundaries(monkeypatch):
    monkeypatch.setattr(writers, "ORDERED_ROWS_PER_GROUP", 4)
    batches = [
        pa.record_batch({"n": values})
        for values in ([0], [1, 2, 3, 4, 5, 6, 7, 8], [9])
    ]
    groups = [group["n"].to_pylist() for group in writers._iter_row_groups(batches)]
    assert groups == [[0, 1, 2, 3], [4, 5, 6, 7], [8, 9]]


def test_row_groups_release_input_batch_memory():
    array_refs = []

    def make_batch(start: int) -> pa.RecordBatch:
        values = np.arange(start, start + 7_000)
        array_refs.append(weakref.ref(values))
        return pa.record_batch({"n": values})

    groups = []
    for group in writers._iter_row_groups(map(make_batch, range(0, 210_000, 7_000))):
        assert sum(ref() is not None for ref in array_refs) <= 1
        assert group["n"].num_chunks == 1
        groups.append(group["n"].to_pylist())
    assert list(map(len, groups)) == [100_000, 100_000, 10_000]
    assert sum(groups, []) == list(range(210_000))


@pytest.mark.parametrize("name", ["", "two words", "semi;colon", "naïve", "line\n"])
def test_rejects_invalid_provenance_names(here, name):
    with pytest.raises(ValueError, match="provenance names"):
        write_provenance(here, {name: "x"})


def test_provenance_values_are_strings_and_truncated_file_reads_as_empty(
    here, tmp_path
):
    write_provenance(here, {"rows": 3, "note": 'it\'s "so"', "nothing": None})
    assert read_provenance(here) == {"rows": "3", "note": 'it\'s "so"', "nothing": ""}
    (tmp_path / "_provenance.json").write_text('{"rows": "3", "no')
    assert read_provenance(here) == {}


def test_scratch_tables_are_stored_in_checkpoint_dir(spark):
    (uri,) = materialize(spark.range(0, 3, 1, 1), "rows").inputFiles()
    assert uri.removeprefix("file://").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    with temporary_table(spark, spark.range(0, 3, 1, 1), "rows") as df:
        path = Path(df.inputFiles()[0].removeprefix("file://"))
        assert path.exists()
    assert not path.exists()


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "rows")
