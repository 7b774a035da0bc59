"""Tests for validating, describing, copying, recompressing, rebuilding and releasing a tree."""

from __future__ import annotations

import hashlib
import json
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bidlake.dataset import recompress, release
from bidlake.dataset.bounds import Bounds, check_bounds
from bidlake.dataset.convert import ConversionOptions, build_tree
from bidlake.dataset.mirror import check_mirror
from bidlake.dataset.recompress import recompress_tree
from bidlake.explore.stored import open_table
from bidlake.quality.keys import reconcile_tree
from bidlake.quality.validate import validate_tree
from tests.builders import award, file_contents, listing, portal_time, write_scrape
from tests.compare import executed_plan

AWARDS = [
    award(
        f"k{n}",
        published_date=portal_time(2019 + n % 3),
        contract_value=f"₹ {n}",
        tender_type="Open",
    )
    for n in range(9)
]
LISTINGS = [listing("a", 2019), listing("a", 2020), listing("b")]


@pytest.fixture(scope="module")
def source(tmp_path_factory) -> Path:
    return write_scrape(
        tmp_path_factory.mktemp("source"), aoc_details=AWARDS, tenders=LISTINGS
    )


@pytest.fixture(scope="module")
def pristine(spark, source, tmp_path_factory) -> Path:
    output_dir = tmp_path_factory.mktemp("pristine")
    build_tree(
        spark, source, output_dir, options=ConversionOptions(zstd_level=3, ordered=True)
    )
    return output_dir


@pytest.fixture
def tree(pristine, tmp_path) -> Path:
    return shutil.copytree(pristine, tmp_path / "my tree")


def data_file(tree: Path, year_label: str, table: str = "aoc_details") -> Path:
    return next((tree / table / f"year_label={year_label}").glob("*.parquet"))


def rewrite_parquet(path: Path, transform) -> None:
    pq.write_table(transform(pq.ParquetFile(path).read()), path)


def test_validation_flags_duplicate_keys_and_missing_tables(
    spark, source, tree, tmp_path
):
    report = validate_tree(
        spark, source, tree, tmp_path / "quality.json", sample_size=4
    )
    report_json = json.loads((tmp_path / "quality.json").read_text())
    tables = {entry["table"]: entry for entry in report_json["tables"]}
    assert not report.passed and not report_json["overall_passed"]
    assert tables["aoc_details"]["passed"]
    assert tables["aoc_details"]["checks"]["json_round_trip"]["clean_rows"] == 4
    assert tables["tenders"]["checks"]["row_count"]["passed"]
    assert not tables["tenders"]["checks"]["primary_key_unique"]["passed"]
    assert "no partition" in tables["aoc_tenders"]["error"]


def test_validation_detects_values_that_differ_from_raw_json(spark, source, tree):
    rewrite_parquet(
        data_file(tree, "2019"), lambda table: table.drop_columns("tender_type")
    )
    (result,) = validate_tree(
        spark, source, tree, tables=["aoc_details", "unknown"]
    ).tables
    assert not result.passed
    assert (result.sample.clean_rows, result.sample.total_mismatches) == (6, 3)
    assert result.sample.examples[0] == {
        "internal_id": "k0",
        "bad_columns": ["tender_type"],
    }


def test_missing_row_fails_validation_and_partition_reconciliation(spark, source, tree):
    rewrite_parquet(data_file(tree, "2020"), lambda table: table.slice(1))
    assert not validate_tree(spark, source, tree, tables=["aoc_details"]).passed
    unbalanced = reconcile_tree(spark, source, tree).filter("NOT balanced").collect()
    assert unbalanced == [("aoc_details", "2020", 3, 0, 0, 2, False)]


def test_bounds_are_inclusive(spark, tree, tmp_path):
    total_bytes = sum(path.stat().st_size for path in tree.glob("*/*/*.parquet"))
    result_df = check_bounds(spark, tree, Bounds(6, 6, total_bytes, total_bytes))
    assert result_df.first() == (2, 6, 6, total_bytes, True, True, True)
    assert check_bounds(spark, tree, Bounds(7, 9, 0, total_bytes)).first()[-3:] == (
        False,
        True,
        False,
    )
    with pytest.raises(FileNotFoundError, match="no converted tree"):
        check_bounds(spark, tmp_path / "nowhere")


def test_recompression_preserves_rows_schemas_and_provenance(spark, tree):
    rewrite_parquet(
        data_file(tree, "2019"),
        lambda table: table.append_column("note", pa.array([1, 2, None])),
    )
    (tree / "aoc_details/year_label=2020/.left-over.parquet").write_bytes(b"junk")

    def snapshot_partitions() -> dict:
        return {
            partition_dir: (
                pq.read_table(partition_dir, partitioning=None)
                .sort_by("internal_id")
                .to_pylist(),
                (partition_dir / "_provenance.json").read_bytes(),
            )
            for partition_dir in tree.glob("*/year_label=*")
        }

    before = snapshot_partitions()
    report = recompress_tree(spark, tree).collect()
    assert snapshot_partitions() == before
    assert {(row.content_equal, row.codec_after) for row in report} == {
        (True, "UNCOMPRESSED")
    }
    file_sizes = (path.stat().st_size for path in tree.glob("*/year_label=*/*.parquet"))
    totals = json.loads((tree / recompress.REPORT_NAME).read_text())
    assert (
        sum(row.bytes_after for row in report)
        == sum(file_sizes)
        == totals["bytes_after"]
    )


def row_group_sizes(path: Path) -> list[int]:
    metadata = pq.read_metadata(path)
    return [
        metadata.row_group(index).num_rows for index in range(metadata.num_row_groups)
    ]


def test_recompression_processes_large_rows_in_batches(spark, tmp_path):
    # Synthetic pages of 1 MiB each.
    pages = {
        "internal_id": [f"k{n}" for n in range(80)],
        "raw_json": ["x" * (1 << 20)] * 80,
    }
    (tmp_path / "aoc_details/year_label=2019").mkdir(parents=True)
    pq.write_table(
        pa.table(pages), tmp_path / "aoc_details/year_label=2019/long.parquet"
    )
    (partition,) = recompress_tree(spark, tmp_path).collect()
    assert partition.content_equal and partition.keys_after == 80
    assert row_group_sizes(data_file(tmp_path, "2019")) == [32, 32, 16]


def test_recompression_does_not_shuffle(spark, tree, here):
    table = open_table(spark, tree, "tenders")
    assert "Exchange" not in executed_plan(
        recompress.rewrite_splits(table, ["2019"], here / "new", 1)
    )


def test_max_zstd_level_reduces_sample_table_size(spark, sample_scrape):
    tree = build_tree(spark, sample_scrape, tables=["tenders"])
    recompress_tree(spark, tree, 1)
    report = recompress_tree(spark, tree, 22).collect()
    assert all(row.content_equal and row.codec_after == "ZSTD" for row in report)
    assert sum(row.bytes_after for row in report) < sum(
        row.bytes_before for row in report
    )


def test_recompression_keeps_original_files_on_content_mismatch(
    spark, tree, monkeypatch
):
    original_encode = recompress.encode_files
    before = file_contents(tree / "aoc_details")

    def encode_corrupted(df, folder, level):
        original_encode(
            df.filter("year IS DISTINCT FROM 2019").fillna("?"), folder, level
        ).count()
        return original_encode(df, folder.parent / "elsewhere", level)

    monkeypatch.setattr(recompress, "encode_files", encode_corrupted)
    assert not any(
        row.content_equal for row in recompress_tree(spark, tree, 5).collect()
    )
    assert file_contents(tree / "aoc_details") == before


def test_interrupted_release_resumes_after_last_completed_stage(
    spark, source, tmp_path, monkeypatch
):
    def raise_interrupt(*_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(release, "describe_tables", raise_interrupt)
        release.release_dataset(spark, source, tmp_path)
    for completed_stage in ("convert_tree", "validate_tree", "copy_table"):
        monkeypatch.setattr(release, completed_stage, None)
    tables = release.release_dataset(spark, source, tmp_path).collect()

    assert [(row.passed, row.released_rows) for row in tables if row.row_count] == [
        (True, 9),
        (False, 0),
    ]
    released_files = file_contents(tmp_path / "release/aoc_details")
    assert released_files == file_contents(tmp_path / "tree/aoc_details")
    assert not (tmp_path / "release/tenders").exists()
    assert (tmp_path / "conversion_report.json").exists()
    assert (tmp_path / "quality_report.json").exists()


def test_release_revalidates_changed_source_and_removes_failed_table(spark, tmp_path):
    def run_release(listings: list[dict]) -> dict[str, int]:
        source = write_scrape(tmp_path / "source", aoc_details=AWARDS, tenders=listings)
        tables = release.release_dataset(spark, source, tmp_path / "build").collect()
        release_dir = tmp_path / "build/release"
        manifest = spark.read.json(str(release_dir / "manifest/files")).collect()
        assert set(release_dir.rglob("*.parquet")) == {
            release_dir / file.path for file in manifest
        }
        dir_names = {path.name for path in release_dir.iterdir()}
        assert dir_names == {"manifest", *(file.table_name for file in manifest)}
        return {row.table_name: row.released_rows for row in tables if row.passed}

    assert run_release([listing("a"), listing("b")]) == {"aoc_details": 9, "tenders": 2}
    assert run_release([listing("a")] * 2) == {"aoc_details": 9}
