"""Tests for raw tables in text landing files and SQLite snapshots. Edge cases are synthetic."""

from __future__ import annotations

import itertools
import sqlite3
from collections import Counter
from contextlib import closing

import pytest

from bidlake.dataset import text_export
from bidlake.dataset.conversions import convert_aoc_tenders
from bidlake.errors import LandingError
from bidlake.plans.specs import AOC_TENDERS
from bidlake.sources.landing import CSV, JSONL, read_landing, write_landing
from bidlake.sources.scrape import Scrape
from tests.builders import make_df, write_scrape


@pytest.mark.parametrize("file_format", [CSV, JSONL])
def test_landing_round_trip_preserves_arbitrary_text(spark, tmp_path, file_format):
    fragments = ["", " ", '"', ",", "\\", "\n", "\r", "\t", "#", "é", "\0", "\ufeff"]
    texts = {"".join(parts) for parts in itertools.product(fragments, repeat=3)}
    texts |= {None, "null", "\\N", "12.", '""""', "x" * 200_000}
    rows = [(text, n or None, text) for n, text in enumerate(texts)] + [
        (None, None, None)
    ] * 2
    schema = "first string, n bigint, last string"
    write_landing(make_df(spark, rows, schema), tmp_path / "landing", file_format)
    loaded_rows = read_landing(
        spark, tmp_path / "landing", file_format, schema
    ).collect()
    assert Counter(map(tuple, loaded_rows)) == Counter(rows)


def test_csv_columns_are_matched_by_name_with_crlf_line_endings(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(b'extra,n,name\r\nx,1,"one, two"\r\ny,,\r\n')
    rows = read_landing(spark, tmp_path, CSV, "name string, n int").collect()
    assert rows == [("one, two", 1), (None, None)]


def test_csv_header_missing_schema_column_raises(spark, tmp_path):
    (tmp_path / "a.csv").write_text("name\nx\n")
    with pytest.raises(ValueError, match=r"lacks the columns \['n'\]"):
        read_landing(spark, tmp_path, CSV, "name string, n int")


def test_inconsistent_csv_headers_fail_load(spark, tmp_path):
    (tmp_path / "a.csv").write_text("name,town\nx,y\n")
    (tmp_path / "b.csv").write_text("town,name\ny,x\n")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_landing(spark, tmp_path, CSV, "name string, town string").collect()


def test_lossy_export_raises_landing_error(spark, awkward_scrape, monkeypatch):
    def write_lossy_landing(df, folder, file_format):
        write_landing(df.fillna(""), folder, file_format)

    monkeypatch.setattr(text_export, "write_landing", write_lossy_landing)
    with pytest.raises(LandingError):
        text_export.load_text_landing(spark, awkward_scrape)


@pytest.mark.parametrize("file_format", [CSV, JSONL])
def test_reads_source_table_from_landing_files(
    spark, awkward_scrape, tmp_path, file_format
):
    df = Scrape(spark, awkward_scrape).table("tenders")
    write_landing(df, tmp_path / f"tenders.{file_format}", file_format)
    assert Counter(Scrape(spark, tmp_path).table("tenders").collect()) == Counter(
        df.collect()
    )


def test_reads_source_table_from_sqlite_snapshot(spark, tmp_path):
    source = write_scrape(tmp_path)
    (source / "aoc_tenders.parquet").unlink()
    rows = [(n * n - 50, f"k{n}", 2020, 12, "Zeo") for n in range(40)]
    rows += [(5000, "odd", "soon", None, None), (5001, None, 2020, "", "Zeo")]
    with closing(sqlite3.connect(source / "snapshot.db")) as conn, conn:
        conn.execute(
            f"CREATE TABLE aoc_tenders({', '.join(AOC_TENDERS.source_columns)})"
        )
        columns = "rowid, internal_id, year, sl_no, org_name"
        conn.executemany(
            f"INSERT INTO aoc_tenders({columns}) VALUES (?, ?, ?, ?, ?)", rows
        )
    converted_df = convert_aoc_tenders(spark, source).select(
        "internal_id", "year", "sl_no", "state"
    )
    expected = [(f"k{n}", 2020, "12", "Zeo") for n in range(40)] + [
        ("odd", None, None, None)
    ]
    assert sorted(converted_df.collect()) == sorted(expected)


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no table named tenders"):
        Scrape(spark, tmp_path).table("tenders")
