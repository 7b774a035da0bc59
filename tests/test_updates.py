"""Tests for table updates: upserts, retagging, schema evolution and ingestion."""

from __future__ import annotations

import hashlib
import json

import pytest

from bidlake.dataset.convert import build_table
from bidlake.dataset.ingest import IngestedListings, ingest_export_files
from bidlake.dataset.upsert import upsert_listings
from bidlake.dataset.widen import add_json_columns
from bidlake.errors import RowCountError
from bidlake.explore.stored import open_table
from bidlake.plans.specs import AOC_DETAILS, TENDERS, JsonField
from bidlake.sources.locations import Location
from bidlake.sources.partitioned import PartitionedTable
from bidlake.sources.scrape import Scrape
from bidlake.states.retag import retag_table
from tests.builders import award, file_contents, listing, write_scrape

EXISTING_ROWS = [
    listing("moves", 2018, scraped_at="1"),
    listing("stays", 2019, scraped_at="5", title="fresh", organisation_name="Zeo"),
    listing("twice", 2020, scraped_at="1", title="old"),
    listing("twice", 2020, scraped_at=None, title="old"),
    listing("other", 2020, organisation_name="Depot at Town"),
]
UPDATE_ROWS = [
    listing("moves", 2021, scraped_at="2"),
    listing("stays", 2019, scraped_at="4", title="stale"),
    listing("twice", 2020, scraped_at="1", title="first delivered"),
    listing("twice", 2020, scraped_at="1"),
    listing("new", 2021),
    listing("test_id_1", 2022),
]
EXPECTED_MERGED_ROWS = [
    ("moves", None, "2021"),
    ("new", None, "2021"),
    ("other", None, "2020"),
    ("stays", "fresh", "2019"),
    ("twice", None, "2020"),
]


@pytest.fixture
def scrape(spark, tmp_path) -> Scrape:
    updates = [
        {"arrival_no": arrival_no, **row} for arrival_no, row in enumerate(UPDATE_ROWS)
    ]
    return Scrape(
        spark,
        write_scrape(
            tmp_path / "source", tenders=EXISTING_ROWS, tender_rescrapes=updates
        ),
    )


@pytest.fixture
def table(spark, scrape, tmp_path):
    return build_table(spark, scrape.folder, TENDERS, tmp_path)


def merge(table, scrape) -> list[str]:
    return upsert_listings(table, scrape.table("tender_rescrapes"), scrape.dictionary)


def rows(table) -> list[tuple]:
    return sorted(table.read().select("internal_id", "title", "year_label").collect())


def test_upsert_rewrites_only_changed_partitions_and_is_idempotent(
    table, scrape, tmp_path
):
    unchanged_files = {
        k: v for k, v in file_contents(tmp_path / "tenders").items() if "=2019" in k
    }
    assert merge(table, scrape) == ["2018", "2020", "2021"]
    assert rows(table) == EXPECTED_MERGED_ROWS
    provenance = table.provenance()
    assert {label: entry["row_count"] for label, entry in provenance.items()} == {
        "2019": "1",
        "2020": "2",
        "2021": "2",
    }
    assert provenance["2021"]["source_db"] == "tenders.parquet"
    merged_files = file_contents(tmp_path / "tenders")
    assert merged_files.items() >= unchanged_files.items()
    assert merge(table, scrape) == []
    assert file_contents(tmp_path / "tenders") == merged_files


def test_interrupted_upsert_completes_on_retry(table, scrape, monkeypatch):
    original_move = Location.move_to

    def move_then_interrupt(source, target):
        original_move(source, target)
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Location, "move_to", move_then_interrupt)
        merge(table, scrape)
    merge(table, scrape)
    assert rows(table) == EXPECTED_MERGED_ROWS


def test_rewrite_rejects_row_count_mismatch(table):
    with pytest.raises(RowCountError):
        table.rewrite({"2020": 0}, table.read(["2020"]).limit(2))
    assert table.read().count() == len(EXISTING_ROWS)


def test_retag_rewrites_only_changed_partitions_and_is_idempotent(
    table, scrape, tmp_path
):
    unchanged_files = {
        k: v for k, v in file_contents(tmp_path / "tenders").items() if "=2020" not in k
    }
    stricter_dictionary = scrape.dictionary.without_needles_below(3)
    assert retag_table(table, stricter_dictionary).collect() == [
        ("2020", "Olvane", None, 1, 1)
    ]
    assert table.read().filter("state IS NOT NULL").select("state").collect() == [
        ("Zeo",)
    ]
    retagged_files = file_contents(tmp_path / "tenders")
    assert retagged_files.items() >= unchanged_files.items()
    assert retag_table(table, stricter_dictionary).isEmpty()
    assert file_contents(tmp_path / "tenders") == retagged_files


def test_adds_typed_columns_from_json_without_rereading_source(spark, tmp_path):
    pages = [
        award("a", **{"Lots (no.)": "3 lots", "Urgent": True}),
        award("b", Urgent="perhaps"),
    ]
    source = write_scrape(tmp_path / "source", aoc_details=pages)
    table = build_table(spark, source, AOC_DETAILS, tmp_path, zstd_level=4)
    (source / "aoc_details.parquet").unlink()
    add_json_columns(table, [JsonField("Lots (no.)", "lots", "count")])
    add_json_columns(table, [JsonField("Urgent", "urgent", "boolean")])

    widened_df = table.read()
    assert widened_df.columns == [*AOC_DETAILS.columns, "lots", "urgent", "year_label"]
    result = widened_df.select("internal_id", "lots", "urgent").collect()
    assert sorted(result) == [("a", 3, True), ("b", None, None)]
    provenance = table.provenance()["unparsed"]
    assert (provenance["source_db"], provenance["zstd_level"]) == (
        "aoc_details.parquet",
        "4",
    )
    with pytest.raises(ValueError, match="cannot name a new column"):
        add_json_columns(table, [JsonField("Urgent", "state")])


def test_ingest_is_idempotent_and_loads_rejected_file_once_corrected(
    spark, here, tmp_path, monkeypatch
):
    # Synthetic export files; the first is truncated in the middle of a UTF-8 character.
    payloads = {name: json.dumps(listing(name, 2020)).encode() for name in "abc"}
    payloads["a"] += '\n\n{"title": "é'.encode()[:-1]
    checksums = [
        {"line_no": n, "line_text": f"{hashlib.sha256(raw).hexdigest()} {name}"}
        for n, (name, raw) in enumerate(payloads.items())
    ]

    def ingest(files: dict[str, bytes]) -> list[tuple]:
        exports = [{"file_name": name, "content": raw} for name, raw in files.items()]
        source = write_scrape(
            tmp_path / "source", export_files=exports, checksum_lines=checksums
        )
        return sorted(
            row[:3] for row in ingest_export_files(spark, source, here / "in").collect()
        )

    expected_a = [("a", 1, "loaded"), ("a", 3, "malformed")]
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(PartitionedTable, "append", None)
        ingest({"a": payloads["a"]})
    assert ingest({"a": payloads["a"], "b": b"{}"}) == [
        *expected_a,
        ("b", 0, "rejected"),
    ]
    stored_paths = set((tmp_path / "in").rglob("*"))
    assert ingest({"a": payloads["a"], "b": b"{}"}) == [
        *expected_a,
        ("b", 0, "rejected"),
    ]
    assert set((tmp_path / "in").rglob("*")) == stored_paths
    assert ingest(payloads) == [*expected_a, ("b", 1, "loaded"), ("c", 1, "loaded")]

    store = IngestedListings(here / "in")
    assert set(store.listings().columns) > set(TENDERS.columns)
    assert {row.line_text for row in store.quarantine().collect()} == {
        "{}",
        '{"title": "\ufffd',
    }
    assert (
        open_table(spark, here / "in", "tenders").provenance()["2020"]["row_count"]
        == "3"
    )
