"""Test that each report with a DuckDB reference query returns exactly the same rows as it."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from bidlake.audit.money import value_outliers
from bidlake.audit.officers import officer_winner_ties
from bidlake.audit.timing import award_notice_as_of
from bidlake.dataset.convert import ConversionOptions, build_tree
from bidlake.explore.across_tables import search_records, tender_lifecycle
from bidlake.explore.summaries import state_year_summary
from bidlake.plans.cross_check import PARTIAL_MARKER, cross_check_sql
from bidlake.reports import ANALYSES, REPORTS
from tests.compare import assert_matches_sql

REPORTS_WITH_SQL = [name for name, report in REPORTS.items() if cross_check_sql(report)]
EXACT_ANALYSES = [
    name
    for name in REPORTS_WITH_SQL
    if REPORTS[name] in ANALYSES
    and PARTIAL_MARKER not in cross_check_sql(REPORTS[name])
]
CASES = [(name, "awkward") for name in REPORTS_WITH_SQL] + [
    (name, "sample") for name in EXACT_ANALYSES
]


@pytest.fixture(scope="module")
def comparisons(request, spark, awkward_scrape, sample_scrape):
    """Run the selected cases concurrently, since query planning dominates on such small inputs."""
    scrape_dirs = {"awkward": awkward_scrape, "sample": sample_scrape}

    def compare_with_sql(name: str, scrape: str):
        report = REPORTS[name]
        scrape_dir = scrape_dirs[scrape]
        return assert_matches_sql(report(spark, scrape_dir), report, scrape_dir)

    tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        test.nodeid: pool.submit(compare_with_sql, **test.callspec.params)
        for test in tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "scrape"), CASES)
def test_report_matches_reference_sql(request, comparisons, name, scrape):
    assert (
        comparisons[request.node.nodeid].result().num_rows
    ), f"{name} finds nothing in {scrape}"


@pytest.mark.parametrize("crowd", [0, 3])
def test_officer_winner_ties_is_independent_of_skew_threshold(
    spark, awkward_scrape, crowd
):
    ties_df = officer_winner_ties(spark, awkward_scrape, crowd)
    assert_matches_sql(ties_df, officer_winner_ties, awkward_scrape)


@pytest.fixture(scope="module")
def awkward_tree(spark, awkward_scrape):
    """Build a tree with aoc_details partitioned by quarter and the other tables by year."""
    quarterly_options = ConversionOptions(by_quarter=True)
    tree = build_tree(
        spark, awkward_scrape, tables=["aoc_details"], options=quarterly_options
    )
    return build_tree(
        spark, awkward_scrape, tree, ["aoc_tenders", "tenders", "tender_details"]
    )


@pytest.mark.parametrize(
    "report",
    [
        state_year_summary,
        search_records,
        tender_lifecycle,
        value_outliers,
        award_notice_as_of,
    ],
)
def test_report_matches_reference_sql_on_converted_tree(
    spark, awkward_scrape, awkward_tree, report
):
    assert_matches_sql(report(spark, awkward_tree), report, awkward_scrape)
