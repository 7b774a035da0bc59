"""End-to-end CLI tests, from a raw scrape to publishing and querying the dataset."""

from __future__ import annotations

import pytest

from bidlake.cli import main
from tests.builders import (
    award,
    listing,
    notice,
    portal_time,
    write_scrape,
    write_table,
)


@pytest.fixture
def source(tmp_path):
    return write_scrape(
        tmp_path / "source",
        aoc_tenders=[{"internal_id": "a", "year": 2020, "org_name": "Depot at Town"}],
        aoc_details=[award("a", contract_value="5", Remarks="late")],
        tenders=[listing("t", 2020)],
        tender_details=[
            notice("t", location="Zeo", epublished_date=portal_time(2020)),
            notice("u"),
        ],
        tender_rescrapes=[listing("v", 2021, arrival_no=1)],
    )


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


def test_conversion_and_validation_commands(run, source, tmp_path):
    tree, manifest, baseline = (
        tmp_path / name for name in ("tree", "manifest", "b.json")
    )
    assert run("verify-bounds", tree) == 1
    assert run("convert", source, tree, "--tables", "tenders", "--ordered") == 0
    assert run("validate", source, tree, "--tables", "tenders") == 0
    assert run("validate", source, tree) == 1
    assert run("validate", source, tree, "--tables", "invoices") == 1
    assert run("convert", source, tree, "--ordered") == 0
    assert run("verify-bounds", tree) == 1
    assert run("verify-bounds", tree, "--min-files", 1, "--min-bytes", 1) == 0
    assert run("manifest", tree, manifest) == 0
    assert run("reproduce-bytes", source, manifest, tmp_path / "again") == 0
    assert run("verify-mirror", manifest, tmp_path / "again") == 0
    assert run("recompress", tree, "--zstd-level", 30) == 1
    assert run("recompress", tree) == 0
    assert run("verify-mirror", manifest, tree) == 1
    assert run("capture-baseline", tree, baseline) == 0
    assert run("reproduce-content", source, baseline, tmp_path / "third") == 0


def test_release_update_and_query_commands(spark, run, source, tmp_path):
    def run_and_collect(*args) -> list:
        output_dir = tmp_path / f"out-{args[0]}"
        assert run(*args, "--out", output_dir) == 0
        return sorted(spark.read.parquet(str(output_dir)).collect())

    assert run("release", source, tmp_path) == 0
    tree = tmp_path / "tree"
    assert run("upsert", source, tree) == 0
    assert run("add-column", tree, "aoc_details", "Remarks", "remarks") == 0
    changes = run_and_collect("diff", tmp_path / "release", tree, "tenders")
    assert [row.status for row in changes] == ["same", "added"]
    assert (
        len(
            run_and_collect(
                "retag", source, tree, "aoc_tenders", "--min-needle-length", 3
            )
        )
        == 1
    )
    assert run_and_collect("sql", tree, "SELECT remarks FROM aoc_details") == [
        ("late",)
    ]
    assert [
        row.internal_id for row in run_and_collect("explore", tree, "--state", "Zeo")
    ] == ["t"]
    assert run_and_collect("report", "state_year_summary", tree)[0].total_value == 5
    assert run("report", "duplicate_keys", source, "--state", "Zeo") == 1
    assert not run_and_collect(
        "audit-buyers", tree, tmp_path / "findings", "--state", "Zeo"
    )
    assert [
        row.files_after for row in run_and_collect("compact", tree / "tenders")
    ] == [1, 1]
    assert [row.action for row in run_and_collect("refresh", source, tree)].count(
        "removed"
    ) == 1
    assert len(run_and_collect("describe", tree)) == 5


def test_build_ingest_and_stream_commands(spark, run, source, tmp_path):
    assert run("build", source, "https://example.org/", tmp_path / "build") == 0
    assert run("ingest", source, tmp_path / "ingested") == 0
    write_table(tmp_path / "inbox/aoc_details/1.parquet", "aoc_details", [award("a")])
    assert (
        run("stream", "award-pages", source, tmp_path / "inbox", tmp_path / "job") == 0
    )
    assert spark.read.parquet(str(tmp_path / "job/table")).count() == 1
