"""Tests for refreshing a dataset from a newer snapshot and compacting after incremental loads."""

from __future__ import annotations

from datetime import timedelta

import pyarrow.parquet as pq

from bidlake.dataset.compact import compact_table
from bidlake.dataset.convert import build_table, convert_tree
from bidlake.dataset.refresh import refresh_tree
from bidlake.plans.records import Records
from bidlake.plans.specs import TENDERS
from bidlake.sources import writers
from bidlake.sources.tree import ConvertedTable
from tests.builders import file_contents, listing, write_scrape


def test_refresh_rewrites_only_changed_partitions_and_is_idempotent(spark, tmp_path):
    unchanged = listing("same", 2018)
    duplicate = listing("twin", 2019)
    old = [
        unchanged,
        duplicate,
        duplicate,
        listing("one", 2019),
        listing("edited", 2020),
        listing("gone", 2021),
    ]
    new = [
        listing("new", 2022),
        listing("edited", 2020, scraped_at="9"),
        *old[3:4] * 2,
        duplicate,
        unchanged,
    ]
    tree = tmp_path / "tree"
    table = build_table(
        spark, write_scrape(tmp_path / "old", tenders=old), TENDERS, tree
    )
    snapshot = write_scrape(tmp_path / "new", tenders=new)
    unchanged_files = {
        k: v for k, v in file_contents(tree / "tenders").items() if "=2018" in k
    }

    assert [row[1:] for row in refresh_tree(spark, snapshot, tree).collect()] == [
        ("2018", "unchanged", 1, 1, ""),
        ("2019", "rewritten", 3, 3, ""),
        ("2020", "rewritten", 1, 1, "9"),
        ("2021", "removed", 1, 0, None),
        ("2022", "added", 0, 1, ""),
    ]
    expected_df = Records(spark, snapshot).converted(TENDERS)
    assert sorted(table.read_declared().collect()) == sorted(expected_df.collect())
    refreshed_files = file_contents(tree / "tenders")
    assert refreshed_files.items() >= unchanged_files.items()
    assert {row.action for row in refresh_tree(spark, snapshot, tree).collect()} == {
        "unchanged"
    }
    assert convert_tree(spark, snapshot, tree, ["tenders"]).passed
    assert file_contents(tree / "tenders") == refreshed_files


def test_compaction_merges_small_files_preserves_rows_and_is_idempotent(
    spark, here, tmp_path
):
    listings = [listing(f"k{n}", 2020, scraped_at=f"{n % 6}") for n in range(300)]
    listings.append(listing("alone", 2021, scraped_at="0"))
    source = write_scrape(tmp_path / "source", tenders=listings)
    df = Records(spark, source).converted(TENDERS)
    table = ConvertedTable(here, TENDERS)
    for batch_id in range(6):
        table.add_delivery(
            df.filter(f"scraped_at = '{batch_id}'"), {"source_db": "scraper"}
        )
    unchanged_files = {
        k: v for k, v in file_contents(tmp_path / "tenders").items() if "=2021" in k
    }
    target_bytes = table.folder("2020").total_size() // 2

    report_df = compact_table(table, target_bytes, retention=timedelta(days=1))
    columns = ("year_label", "files_before", "files_after", "stale_files")
    assert report_df.select(*columns).collect() == [
        ("2020", 6, 2, 6),
        ("2021", 1, 1, 0),
    ]
    assert sorted(table.read_declared().collect()) == sorted(df.collect())
    expected_stats = {"row_count": "300", "scraped_at_min": "0", "scraped_at_max": "5"}
    assert (
        table.provenance()["2020"].items()
        >= (expected_stats | {"source_db": "scraper"}).items()
    )

    compacted_files = file_contents(tmp_path / "tenders")
    assert compacted_files.items() >= unchanged_files.items()
    assert compact_table(table, target_bytes).select(*columns).first() == (
        "2020",
        2,
        2,
        0,
    )
    assert file_contents(tmp_path / "tenders") == compacted_files


def test_max_zstd_level_uses_arrow_writer_for_conversion_and_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(writers, "ROWS_PER_FILE", 40)
    source = write_scrape(
        tmp_path / "source", tenders=[listing(f"k{n}", 2020) for n in range(100)]
    )
    table = build_table(spark, source, TENDERS, tmp_path / "tree", zstd_level=22)

    def get_file_row_counts() -> list[int]:
        files = (tmp_path / "tree/tenders/year_label=2020").glob("*.parquet")
        footers = list(map(pq.read_metadata, files))
        assert all("arrow" in footer.created_by for footer in footers)
        return sorted(footer.num_rows for footer in footers)

    assert get_file_row_counts() == [20, 40, 40]
    compact_table(table)
    assert get_file_row_counts() == [100]
    expected_df = Records(spark, source).converted(TENDERS)
    assert sorted(table.read_declared().collect()) == sorted(expected_df.collect())
