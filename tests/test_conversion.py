"""Tests for the conversion job: restarts, failures, trial runs and checksum verification."""

from __future__ import annotations

import hashlib
import json
import shutil
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from bidlake.dataset.conversions import (
    convert_aoc_details,
    convert_tender_details,
    convert_tenders,
)
from bidlake.dataset.convert import (
    REPORT_NAME,
    ConversionOptions,
    TableWrite,
    convert_tree,
)
from bidlake.dataset.widen import promote_json_key
from bidlake.errors import ChecksumError, ConversionError
from bidlake.explore.stored import filter_table, open_table, read_partition
from bidlake.plans.conversion import convert_rows
from bidlake.plans.specs import TENDERS
from bidlake.quality.validate import validate_tree
from bidlake.sources.provenance import ENTRY_NAMES, read_provenance
from bidlake.sources.scrape import Scrape
from bidlake.sources.tree import ConvertedTable
from tests.builders import file_contents, listing, write_scrape

LISTINGS = [
    listing("a", 2019, organisation_name="Zeo", scraped_at="b"),
    listing("a", 2019, scraped_at="a"),
    listing("b", 2020),
    listing("c", 2021),
    listing("d"),
    listing("test_id_1", 2005),
    listing(None, 2006),
]
LABELS = ["2019", "2020", "2021", "unparsed"]


@pytest.fixture
def source(tmp_path):
    return write_scrape(tmp_path / "source", tenders=LISTINGS)


@pytest.fixture
def stored(tmp_path):
    return tmp_path / "tree" / "tenders"


@pytest.fixture
def convert(spark, source, tmp_path):
    def run_conversion(**kwargs):
        options = ConversionOptions(**kwargs)
        return convert_tree(
            spark, source, tmp_path / "tree", ["tenders"], options
        ).tables[0]

    return run_conversion


def partition_statuses(result) -> dict[str, str]:
    return {partition.label: partition.status for partition in result.partitions}


def test_copied_partition_is_zstd_compressed_and_includes_provenance(
    convert, stored, here, tmp_path
):
    assert convert(provenance={"source_url": "https://example.org"}).passed
    assert sorted(folder.name for folder in stored.glob("year_label=*")) == [
        f"year_label={label}" for label in LABELS
    ]
    partition_copy = shutil.copytree(stored / "year_label=2019", tmp_path / "alone")
    entries = read_provenance(here / "alone")
    assert tuple(entries) == ENTRY_NAMES
    assert entries.items() >= {
        ("row_count", "2"),
        ("scraped_at_min", "a"),
        ("scraped_at_max", "b"),
        ("source_url", "https://example.org"),
        ("source_db_sha256", "UNKNOWN"),
    }
    assert pq.read_table(partition_copy).column_names == list(TENDERS.columns)
    footer = pq.read_metadata(next(partition_copy.glob("*.parquet")))
    assert footer.row_group(0).column(0).compression == "ZSTD"


def test_rerun_is_noop_unless_forced(convert, stored):
    convert()
    before = file_contents(stored)
    rerun = convert()
    assert rerun.passed and partition_statuses(rerun) == dict.fromkeys(
        LABELS, "skipped"
    )
    assert file_contents(stored) == before
    assert partition_statuses(convert(force=True)) == dict.fromkeys(LABELS, "written")
    assert len(file_contents(stored)) == len(before)


def test_incomplete_partitions_are_rewritten(spark, convert, stored):
    convert()
    intact_files = {
        name: data for name, data in file_contents(stored).items() if "unparsed" in name
    }
    next((stored / "year_label=2019").glob("*.parquet")).write_bytes(b"")
    truncated_file = next((stored / "year_label=2020").glob("*.parquet"))
    truncated_file.write_bytes(truncated_file.read_bytes()[:-20])
    (stored / "year_label=2021/_provenance.json").unlink()
    shutil.copytree(stored / "year_label=2021", stored / "year_label=2022")

    result = convert()
    assert result.passed
    assert partition_statuses(result) == dict.fromkeys(LABELS, "written") | {
        "unparsed": "skipped"
    }
    assert file_contents(stored).items() >= intact_files.items()
    rows = spark.read.parquet(str(stored)).collect()
    assert sorted(row.internal_id for row in rows) == list("aabcd")


def test_failed_partition_does_not_block_other_partitions(spark, source, here):
    scrape = Scrape(spark, source)
    raw_df = scrape.kept("tenders")
    convert = partial(convert_rows, spec=TENDERS, dictionary=scrape.dictionary)
    failing_expr = expr("IF(year = 2020, raise_error('bad disk'), title)")
    table = ConvertedTable(here / "tree", TENDERS)
    first_run = TableWrite(
        table, raw_df, lambda df: convert(df).withColumn("title", failing_expr)
    ).run(5)
    assert partition_statuses(first_run) == dict.fromkeys(LABELS, "written") | {
        "2020": "failed"
    }
    assert not first_run.passed and "bad disk" in first_run.failures[0]["error"]
    assert table.labels() == ["2019", "2021", "unparsed"]

    rerun = TableWrite(table, raw_df, convert).run(5)
    assert rerun.passed
    assert partition_statuses(rerun) == dict.fromkeys(LABELS, "skipped") | {
        "2020": "written"
    }


def test_source_is_scanned_only_twice_when_all_partitions_fail(spark, source, here):
    scrape, input_files = Scrape(spark, source), []

    def failing_convert(df):
        input_files.append(df.inputFiles())
        converted_df = convert_rows(df, TENDERS, scrape.dictionary)
        return converted_df.withColumn("title", expr("string(raise_error('bad disk'))"))

    raw_df = scrape.kept("tenders")
    result = TableWrite(
        ConvertedTable(here / "tree", TENDERS), raw_df, failing_convert
    ).run(5)
    assert partition_statuses(result) == dict.fromkeys(LABELS, "failed")
    assert (
        input_files.count(raw_df.inputFiles()) == 1 and max(map(len, input_files)) == 1
    )


def test_report_lists_failed_partitions_and_tables(spark, source, stored):
    stored.mkdir(parents=True)
    (stored / "year_label=2020").touch()
    (source / "aoc_details.parquet").unlink()
    assert not convert_tree(spark, source, stored.parent).passed
    report = json.loads((stored.parent / REPORT_NAME).read_text())
    failures = [(failure["table"], failure["label"]) for failure in report["failures"]]
    assert failures == [("aoc_details", None), ("tenders", "2020")]
    assert not report["passed"] and all(
        failure["error"] for failure in report["failures"]
    )
    assert [table["rows_written"] for table in report["tables"]] == [0, 0, 4, 0]


def test_run_fails_when_completed_partition_is_missing_rows(
    spark, convert, source, tmp_path
):
    convert()
    write_scrape(source, tenders=[*LISTINGS, listing("late", 2019)])
    with pytest.raises(ConversionError, match="6 rows in, 5 stored"):
        convert_tenders(spark, source, tmp_path / "tree")


def test_partitions_from_different_source_versions_are_not_mixed(
    convert, source, stored
):
    convert()
    write_scrape(
        source, tenders=[*LISTINGS, listing("late", 2019), listing("new", 2024)]
    )
    assert partition_statuses(convert())["2024"] == "failed"
    assert not (stored / "year_label=2024").exists()
    assert convert(force=True).stored_rows == 7


def test_rerun_detects_changed_source_row_but_ignores_row_order(
    spark, convert, source, stored
):
    convert()
    write_scrape(source, tenders=LISTINGS[::-1])
    assert convert().passed
    write_scrape(source, tenders=[*LISTINGS[:3], listing("c", 2022), *LISTINGS[4:]])
    assert "other source rows" in convert().error
    (validation,) = validate_tree(
        spark, source, stored.parent, tables=["tenders"]
    ).tables
    assert validation.stale_labels == ["2021"]


def test_trial_run_output_is_not_treated_as_complete(convert):
    assert convert(row_limit=3).stored_rows == 3
    full_run = convert()
    assert full_run.stored_rows == 5 and partition_statuses(full_run) == dict.fromkeys(
        LABELS, "written"
    )
    with pytest.raises(ValueError, match="trial run"):
        convert(row_limit=3)


def test_checksum_mismatch_aborts_before_writing(convert, tmp_path):
    (tmp_path / "sums").write_text(f"{'0' * 64}  tenders.parquet\n")
    with pytest.raises(ChecksumError, match="tenders.parquet"):
        convert(checksum_list=tmp_path / "sums")
    assert not (tmp_path / "tree").exists()


def test_missing_file_only_warns_and_verified_checksum_is_recorded(
    convert, source, here, tmp_path, caplog
):
    digest = hashlib.sha256((source / "tenders.parquet").read_bytes()).hexdigest()
    (tmp_path / "sums").write_text(
        f"old tenders.parquet\n\n{digest}\ttenders.parquet\nabc gone.db"
    )
    assert convert(checksum_list=tmp_path / "sums").passed
    assert "gone.db" in caplog.text
    assert (
        read_provenance(here / "tree/tenders/year_label=2019")["source_db_sha256"]
        == digest
    )


def test_checksum_file_in_source_directory_is_verified_by_default(convert, source):
    digest = hashlib.sha256((source / "tenders.parquet").read_bytes()).hexdigest()
    (source / "SHA256SUMS").write_text("abc  tenders.parquet\n")
    with pytest.raises(
        ChecksumError, match=rf"tenders.parquet \(listed abc, found {digest}\)"
    ):
        convert()
    assert convert(verify_checksums=False).passed
    assert convert().passed
    with pytest.raises(ChecksumError):
        convert(verify_checksums=True)


def test_unquoted_json_numbers_are_extracted_verbatim(spark, tmp_path):
    pages = [
        '{"Tender Ref. No.": 2024.10, "Tender Reference Number": 2024.10, "Remarks": 2024.10}',
        '{"Tender Description": 12345678.50, "Tender Title": 12345678.50, "Remarks": 12345678.50}',
        '{"x": {"Contract Value": 1, "EMD": 1, "Estimated Value (Rs.)": 1}, "EMD": 12345678.50,'
        ' "Contract Value": 12345678.50, "Estimated Value (Rs.)": 12345678.50}',
        r'{"Date of Completion\/Completion Period in Days": 4.00, "Tender F\u0065e": 4e00,'
        r' "\u0045stimated Value (Rs.)": 4e00}',
        '{"Tender Type": "Open", "Remarks": "Open"},{"bidlake:end":""}] junk',
    ]
    rows = [
        {"internal_id": str(n), "details_json": page} for n, page in enumerate(pages)
    ]
    source = write_scrape(tmp_path, aoc_details=rows, tender_details=rows)
    for job in (convert_aoc_details, convert_tender_details, promote_json_key):
        flat_df = (
            job(spark, source)
            .sort("internal_id")
            .drop("internal_id", "raw_json", "year_label")
        )
        values = [set(row) - {None} for row in flat_df.collect()]
        assert values == [{"2024.10"}, {"12345678.50"}, {12345678.5}, {400}, set()]


def test_reading_one_quarter_prunes_other_partitions(spark, convert, tmp_path):
    convert(by_quarter=True)
    by_label_df = read_partition(spark, tmp_path / "tree", "tenders", "2020-q2")
    by_year_df = filter_table(
        open_table(spark, tmp_path / "tree", "tenders"), None, 2020, 2020
    )
    for df in (by_label_df, by_year_df):
        assert [row.internal_id for row in df.collect()] == ["b"]
        assert all("period_label=2020-q2" in uri for uri in df.inputFiles())
    with pytest.raises(ValueError, match="already partitioned by period_label"):
        convert()


def test_rejects_invalid_conversion_arguments(spark, source, tmp_path):
    with pytest.raises(ValueError, match="only a year"):
        convert_tree(
            spark, source, tmp_path / "tree", options=ConversionOptions(by_quarter=True)
        )
    with pytest.raises(ValueError, match="no known table"):
        convert_tree(spark, source, tmp_path / "tree", ["invoices"])
    assert not (tmp_path / "tree").exists()
