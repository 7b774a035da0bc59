"""Tests for reports and SQL on scoped trees, incomplete trees and the published layout."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from bidlake.audit.money import first_digit_test, split_purchases
from bidlake.audit.scoped import run_audit
from bidlake.audit.timing import award_notice_as_of
from bidlake.dataset.bounds import check_bounds
from bidlake.dataset.convert import ConversionOptions, build_tree, convert_tree
from bidlake.dataset.mirror import copy_table
from bidlake.errors import IncompleteTreeError
from bidlake.explore.stored import open_table, run_sql
from bidlake.explore.summaries import state_year_summary
from bidlake.plans.records import Records, Scope
from tests.builders import award, notice, portal_time, write_scrape

AWARDS = {
    "early": ("Zeo Depot", 2019, "roads"),
    "first": ("Zeo Depot", 2020, "roads"),
    "last": ("Zeo Depot", 2021, "mixed"),
    "typo": ("Zeo Depot", 5023, ""),
    "undated": ("Zeo Depot", None, "roads"),
    "elsewhere": ("Olvane Depot", 2020, "roads"),
    "nowhere": ("Depot", 2020, None),
}
SECTORS = [
    ("roads", "Roads"),
    ("roads", ""),
    ("mixed", "Roads"),
    ("mixed", "Food"),
    ("", "Roads"),
]
COUNT_AWARDS = "SELECT count(*) FROM aoc_details"


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    award_fields = {"contract_date": portal_time(2022), "tender_ref_no": "R1"}
    awards = [
        award(
            key,
            organisation_name=buyer,
            published_date=year and portal_time(year),
            tender_id=tender_id,
            contract_value="07" * 200 if key == "first" else "30",
            **award_fields,
        )
        for key, (buyer, year, tender_id) in AWARDS.items()
    ]
    notice_fields = {"organisation_name": "Zeo Depot", "tender_reference_number": "R1"}
    notices = [
        notice(
            f"n{n}",
            tender_id=key,
            product_category=sector,
            epublished_date=portal_time(2001),
            **notice_fields,
        )
        for n, (key, sector) in enumerate(SECTORS)
    ]
    return write_scrape(
        tmp_path_factory.mktemp("raw"), aoc_details=awards, tender_details=notices
    )


@pytest.fixture(scope="module")
def tree(spark, source, tmp_path_factory):
    return build_tree(spark, source, tmp_path_factory.mktemp("tree")).local_path


@pytest.mark.parametrize("folder", ["source", "tree"])
def test_scope_selects_awards_matching_all_filters(spark, request, folder):
    def get_award_ids(**filters) -> set[str]:
        scope = Scope(request.getfixturevalue(folder), **filters)
        return {key for (key,) in Records(spark, scope).awards("internal_id").collect()}

    assert get_award_ids(state="Zeo", first_year=2020, last_year=2021) == {
        "first",
        "last",
    }
    assert get_award_ids(first_year=2021) == {"last", "typo"}
    assert get_award_ids(sector="Roads") == {"early", "first", "undated", "elsewhere"}
    assert get_award_ids(sector="Food", state="Zeo", first_year=2021) == {"last"}


def test_report_prunes_year_partitions_outside_scope(spark, tree):
    findings_df = split_purchases(spark, Scope(tree, first_year=2020, last_year=2020))
    assert [uri.split("/")[-2] for uri in findings_df.inputFiles()] == [
        "year_label=2020"
    ]


def test_audit_output_includes_state_and_links_to_out_of_scope_notices(
    spark, tree, tmp_path
):
    run_audit(
        spark,
        Scope(tree, first_year=2020, last_year=2020),
        award_notice_as_of,
        tmp_path / "out",
    )
    output_df = spark.read.parquet(str(tmp_path / "out")).select(
        "internal_id", "notice_id", "state"
    )
    expected = [
        ("elsewhere", None, "Olvane"),
        ("first", "n4", "Zeo"),
        ("nowhere", None, None),
    ]
    assert sorted(output_df.collect()) == expected


@pytest.mark.parametrize("folder", ["source", "tree"])
def test_first_digit_is_counted_when_value_overflows_double(spark, request, folder):
    buyers_df = first_digit_test(
        spark, Scope(request.getfixturevalue(folder), state="Zeo")
    )
    assert buyers_df.first().digit_counts == [0, 0, 4, 0, 0, 0, 1, 0, 0]


@pytest.mark.parametrize(("row_limit", "stored_rows"), [(2, 2), (0, 4)])
def test_trial_output_and_failed_partitions_require_allow_incomplete(
    spark, source, tmp_path, row_limit, stored_rows
):
    if not row_limit:
        (tmp_path / "aoc_details").mkdir()
        (tmp_path / "aoc_details/year_label=2020").touch()
    convert_tree(
        spark, source, tmp_path, ["aoc_details"], ConversionOptions(row_limit=row_limit)
    )
    with pytest.raises(IncompleteTreeError):
        state_year_summary(spark, tmp_path)
    with pytest.raises(IncompleteTreeError):
        run_sql(spark, tmp_path, COUNT_AWARDS)
    summary = state_year_summary(
        spark, Scope(tmp_path, allow_incomplete=True)
    ).collect()
    assert sum(row.awards for row in summary) == stored_rows
    assert (
        run_sql(spark, tmp_path, COUNT_AWARDS, allow_incomplete=True).first()[0]
        == stored_rows
    )


def test_copied_trial_output_is_rejected(spark, source, here):
    trial_tree = build_tree(
        spark, source, None, ["aoc_details"], ConversionOptions(row_limit=2)
    )
    copy_table(
        open_table(spark, trial_tree, "aoc_details", allow_incomplete=True), here
    )
    with pytest.raises(IncompleteTreeError, match="trial"):
        state_year_summary(spark, here)


def test_unknown_partition_layout_raises(spark, tmp_path):
    (tmp_path / "aoc_details/2020").mkdir(parents=True)
    (tmp_path / "aoc_details/year=1900").mkdir()
    with pytest.raises(FileNotFoundError, match="known layout"):
        run_sql(spark, tmp_path, COUNT_AWARDS)
