"""Tests for how streaming jobs handle restarts, replayed micro-batches and late data."""

from __future__ import annotations

from datetime import datetime, timedelta
from pathlib import Path

import pytest

from bidlake.sources.layered import LayeredTable
from bidlake.sources.scrape import Scrape
from bidlake.streaming.jobs import StreamJob
from bidlake.streaming.monitoring import (
    HourlyPageQuality,
    ListingPageMatches,
    WorkerSessions,
)
from bidlake.streaming.tables import (
    ConvertedAwardPages,
    CurrentTenders,
    DistinctAwardListings,
)
from tests.builders import (
    award,
    listing,
    notice,
    portal_time,
    write_scrape,
    write_table,
)


class ReplayHarness:
    """Feeds rows to a job and replays each micro-batch to simulate a crash before its commit."""

    def __init__(self, job: StreamJob, folder: Path):
        self.job = job
        self.inbox = folder / "inbox"
        self.deliveries = 0
        self.commits = folder / "job/checkpoint/commits"
        for table in job.reads:
            (self.inbox / table).mkdir(parents=True)

    def deliver(self, *columns: str, **tables: list[dict]) -> list[tuple]:
        for table, rows in tables.items():
            write_table(self.inbox / table / f"{self.deliveries}.parquet", table, rows)
        self.job.catch_up(self.inbox)
        (self.commits / str(self.deliveries)).unlink()
        (self.commits / f".{self.deliveries}.crc").unlink(missing_ok=True)
        self.job.catch_up(self.inbox)
        self.deliveries += 1
        return sorted(map(tuple, self.job.result().select(*columns).collect()), key=str)


@pytest.fixture
def feed(spark, here, tmp_path):
    dictionary = Scrape(spark, write_scrape(tmp_path / "source")).dictionary
    return lambda job_class: ReplayHarness(
        job_class(here / "job", dictionary), tmp_path
    )


def make_timestamp(day: int, time_of_day: str) -> str:
    return f"2026-06-{day:02} {time_of_day}"


def test_pages_are_appended_exactly_once(feed, tmp_path):
    harness = feed(ConvertedAwardPages)
    columns = ("internal_id", "year_label")
    harness.deliver(
        *columns, aoc_details=[award("a", published_date=portal_time(2020))]
    )
    result = harness.deliver(*columns, aoc_details=[award("b"), award("test_id_1")])
    assert result == [("a", "2020"), ("b", "unparsed")]
    assert list(tmp_path.glob("job/table/year_label=2020/*.zstd.parquet"))


def test_deduplicates_across_restarts(feed):
    harness = feed(DistinctAwardListings)
    columns = ("internal_id", "year")
    row = {"internal_id": "a", "year": 2020, "sl_no": "1"}
    assert harness.deliver(*columns, aoc_tenders=[row] * 3) == [("a", 2020)]
    second_batch = [row | {"sl_no": "9"}, row | {"year": None}]
    assert harness.deliver(*columns, aoc_tenders=second_batch) == [
        ("a", 2020),
        ("a", None),
    ]


def test_max_partitions_limits_state_store_count(spark, feed, tmp_path):
    harness = feed(DistinctAwardListings)
    original = spark.conf.get("spark.sql.shuffle.partitions")
    harness.job.max_partitions = 2
    assert harness.deliver("internal_id", aoc_tenders=[{"internal_id": "a"}]) == [
        ("a",)
    ]
    assert len(list(tmp_path.glob("job/checkpoint/state/*/[0-9]*/1.changelog"))) == 2
    assert spark.conf.get("spark.sql.shuffle.partitions") == original


def test_late_rescrape_is_counted_without_overwriting_newer_record(feed):
    harness = feed(CurrentTenders)
    columns = ("internal_id", "arrival_no", "year_label", "deliveries")
    first_batch = [
        listing(key, 2020, scraped_at="5", arrival_no=n) for n, key in enumerate("ab")
    ]
    harness.deliver(*columns, tender_rescrapes=first_batch)
    second_batch = [
        listing("a", 2019, scraped_at="4", arrival_no=2),
        listing("b", 2021, scraped_at="5", arrival_no=3),
    ]
    result = harness.deliver(*columns, tender_rescrapes=second_batch)
    assert result == [("a", 0, "2020", 2), ("b", 3, "2021", 2)]


def test_late_page_is_counted_in_its_event_time_window(feed):
    harness = feed(HourlyPageQuality)
    columns = ("hour_start", "pages", "bad_json")
    first_batch = [
        notice("a", scraped_at=make_timestamp(1, "10:00:00.0")),
        notice("b", scraped_at=make_timestamp(30, "08:10:00.0")),
    ]
    harness.deliver(*columns, tender_details=first_batch)
    late_batch = [
        {"internal_id": "c", "scraped_at": make_timestamp(1, "10:59:59.9")},
        notice("d"),
    ]
    assert harness.deliver(*columns, tender_details=late_batch) == [
        (None, 1, 0),
        (datetime(2026, 6, 1, 10), 2, 1),
        (datetime(2026, 6, 30, 8), 1, 0),
    ]


def test_listings_match_pages_regardless_of_arrival_order(feed):
    harness = feed(ListingPageMatches)
    columns = ("internal_id", "matched")
    listings = [
        listing(key, scraped_at=make_timestamp(1, "23:00:00.0"))
        for key in ("just", "just", "slow")
    ]
    early_page = notice("page first", scraped_at=make_timestamp(9, "01:00:00.0"))
    result = harness.deliver(*columns, tenders=listings, tender_details=[early_page])
    assert result == [("just", False), ("just", False), ("slow", False)]

    pages = [
        notice("just", scraped_at=make_timestamp(2, "23:00:00.0")),
        notice("slow", scraped_at=make_timestamp(2, "23:00:00.000001")),
    ]
    late_listing = listing("page first", scraped_at=make_timestamp(8, "02:00:00.0"))
    result = harness.deliver(*columns, tenders=[late_listing], tender_details=pages)
    assert result == [
        ("just", True),
        ("just", True),
        ("page first", True),
        ("slow", False),
    ]
    assert harness.deliver(*columns, tender_details=pages * 2) == result


def test_late_listing_merges_adjacent_sessions(feed):
    harness = feed(WorkerSessions)
    columns = ("listings", "unparsed")
    times = ("10:00:00.0", "11:00:00.0", "11:30:00.000001")
    listings = [
        listing("a", 2020, scraped_at=make_timestamp(1, time)) for time in times
    ]
    assert harness.deliver(*columns, tenders=listings) == [(1, 0)] * 3
    late_listing = listing("b", scraped_at=make_timestamp(1, "10:30:00.0"))
    assert harness.deliver(*columns, tenders=[late_listing]) == [(1, 0), (3, 1)]


@pytest.mark.parametrize(
    ("job", "column", "expected"),
    [
        (ConvertedAwardPages, "state", {"Zeo", None}),
        (CurrentTenders, "state", {"Zeo", None}),
        (HourlyPageQuality, "state_fraction", {0.5}),
    ],
)
def test_stream_tagging_supports_large_dictionary(
    spark, tmp_path, job, column, expected
):
    names = {"a": "Depot of Town2499", "b": "Depot of Town2500"}
    source = write_scrape(
        tmp_path,
        state_synonyms=[
            {"spelling": f"Town{n}", "state_name": "Zeo", "list_pos": n}
            for n in range(2500)
        ],
        aoc_details=[award(key, organisation_name=name) for key, name in names.items()],
        tender_details=[
            notice(key, organisation_name=name) for key, name in names.items()
        ],
        tender_rescrapes=[
            listing(key, organisation_name=name) for key, name in names.items()
        ],
    )
    assert {row[column] for row in job.backfill(spark, source, 1).collect()} == expected


def test_job_deletes_replaced_files_after_retention_period(feed):
    harness = feed(CurrentTenders)
    replaced_file_counts = []
    for batch_id, retention_hours in enumerate((1, 1, 1, 0)):
        harness.job.retention = timedelta(hours=retention_hours)
        rescrape = listing("a", 2020, arrival_no=batch_id)
        assert harness.deliver("deliveries", tender_rescrapes=[rescrape]) == [
            (batch_id + 1,)
        ]
        replaced_file_counts.append(harness.job.table.layers.replaced_files().count())
    assert replaced_file_counts == [0, 0, 2, 0]


def test_small_batch_compaction_skips_large_layer_and_bounds_storage(
    spark, here, tmp_path
):
    def make_batch(num_rows: int):
        return spark.range(num_rows).selectExpr(
            "sha2(string(id), 256) AS key", "1L AS n"
        )

    def sum_by_key(df):
        return df.groupBy("key").sum("n").toDF("key", "n")

    def get_stored_bytes() -> int:
        return sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))

    table = LayeredTable(here, "key string, n bigint", sum_by_key)
    table.add(make_batch(5000), 0)
    initial_files = list(tmp_path.rglob("*.parquet"))
    initial_bytes = get_stored_bytes()
    for batch_id in range(1, 21):
        table.layers.expire(timedelta(0))
        table.add(make_batch(500), batch_id)
        assert (
            len(table.layers.labels()) <= 4 and get_stored_bytes() < 2 * initial_bytes
        )
    assert all(path.exists() for path in initial_files)
    assert dict(table.read().groupBy("n").count().collect()) == {21: 500, 1: 4500}
