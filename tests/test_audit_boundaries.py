"""Boundary tests for each audit rule, with hand-computed expected results."""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta

import pytest

from bidlake.audit import competition, history, money, officers, timing
from bidlake.explore import summaries
from bidlake.quality import profiles
from tests.builders import award, listing, notice, portal_time, write_scrape

START = datetime(2024, 1, 1)


def time_after_start(days: float = 0, minutes: int = 0) -> str:
    return portal_time(START + timedelta(days=days, minutes=minutes))


def make_award(
    buyer: str, firms: str = "Firm", value: object = None, day: int = 0, **extra
) -> dict:
    parties = {"organisation_name": buyer, "selected_bidders": firms}
    return {
        **parties,
        "contract_value": value,
        "contract_date": time_after_start(day),
        **extra,
    }


@pytest.fixture
def run(spark, tmp_path):
    """Run a report on award and notice field dicts; return selected columns as sorted tuples."""

    def run_report(
        report, columns: str, awards=(), notices=(), **tables
    ) -> list[tuple]:
        source = write_scrape(
            tmp_path,
            aoc_details=[
                award(f"a{n:04}", **fields) for n, fields in enumerate(awards)
            ],
            tender_details=[
                notice(f"n{n}", **fields) for n, fields in enumerate(notices)
            ],
            **tables,
        )
        return sorted(
            map(tuple, report(spark, source).select(*columns.split()).collect()),
            key=str,
        )

    return run_report


def test_split_purchase_spans_at_most_29_days_and_exceeds_limit(run):
    purchases = {
        "day 29": [(0, 200_000), (1, 200_000), (29, 200_000)],
        "day 30": [(0, 200_000), (1, 200_000), (30, 200_000)],
        "sum at limit": [(0, 200_000), (1, 200_000), (2, 100_000)],
        "award at limit": [(0, 500_000), (0, 1), (0, 1)],
        "award over limit": [(0, 500_001), (0, 300_000), (0, 300_000)],
    }
    awards = [
        make_award(b, value=v, day=day)
        for b, parts in purchases.items()
        for day, v in parts
    ]
    assert run(
        money.split_purchases, "buyer window_end awards total_value", awards
    ) == [
        ("AWARD AT LIMIT", date(2024, 1, 1), 3, 500_002),
        ("DAY 29", date(2024, 1, 30), 3, 600_000),
    ]


def test_outlier_requires_ten_awards_and_over_50x_deviation_from_lower_median(run):
    values = {
        "ten": [1.99, 2, 100, 100, 100, 900, 900, 900, 5000, 5001],
        "nine": [1] * 8 + [10**6],
    }
    awards = [
        make_award(buyer, value=value) for buyer in values for value in values[buyer]
    ]
    actual = run(money.value_outliers, "award_value buyer_median direction", awards)
    assert actual == [(1.99, 100, "low"), (5001, 100, "high")]


def test_value_equal_to_limit_counts_as_just_under(run):
    awards = [
        make_award("b", value=value)
        for value in (450_000, 450_001, 500_000, 550_000, 550_001)
    ]
    assert run(money.values_below_limit, "just_under just_over", awards) == [(2, 1)]


def test_fiscal_year_ends_on_march_31(run):
    awards = [
        make_award("b", value=value, day=day)
        for day, value in {59: 4, 60: 1, 90: 3, 91: 9}.items()
    ]
    actual = run(money.year_end_rush, "fiscal_year awards march_share", awards)
    assert actual == [(2023, 3, 0.5), (2024, 1, 0)]


def test_duplicate_awards_ignore_firm_order_and_require_tender_id(run):
    postings = [
        ("t", "A, B"),
        ("t", "b,a."),
        ("t", "B, A"),
        ("t", "A"),
        ("", "C"),
        ("", "C"),
    ]
    awards = [
        make_award("b", firms, 10, tender_id=tender_id) for tender_id, firms in postings
    ]
    assert run(money.duplicate_awards, "first_id copies excess_value", awards) == [
        ("a0000", 3, 20)
    ]


def test_buyers_tied_on_single_bid_count_share_rank_with_gaps(run):
    bids = {"a": [1, 1], "b": [1, 1, 2, 5], "c": [1, 0, None], "d": [3], "e": [0]}
    awards = [
        make_award(buyer, num_bids_received=count)
        for buyer in bids
        for count in bids[buyer]
    ]
    actual = run(
        competition.single_bid_rates, "buyer single_bid_rate buyer_rank", awards
    )
    assert actual == [("A", 1, 1), ("B", 0.5, 1), ("C", 1, 3), ("D", 0, 4)]


def test_buyer_concentration_splits_joint_awards_equally(run):
    awards = [
        make_award("b", "A, B", 40),
        make_award("b", "A", 20),
        make_award("b", "C, D", 20),
        make_award("b", "E", 0),
    ]
    actual = run(
        competition.buyer_concentration,
        "awards winners top_share top3_share hhi",
        awards,
    )
    assert actual == [(3, 4, 0.5, 0.875, 22 / 64)]


def test_streak_ends_on_different_winner_but_not_on_joint_award(run):
    firms = ["A", "A", "A, B", "A", "B", "A", "A"]
    awards = [make_award("b", firm, day=day) for day, firm in enumerate(firms)]
    actual = run(competition.repeat_winner_streaks, "winner awards last_day", awards)
    assert actual == [("A", 3, date(2024, 1, 4))]


def test_contract_end_date_is_exclusive(run):
    starts = [("A", 0), ("A", 10), ("B", 0), ("B", 9)]
    awards = [
        make_award("b", firm, day=day, completion_period_days=10)
        for firm, day in starts
    ]
    actual = run(
        competition.bidder_peak_workload, "winner peak_contracts busy_days", awards
    )
    assert actual == [("A", 1, 20), ("B", 2, 19)]


def test_bid_rotation_ranks_first_and_random_sequences_are_not_flagged(spark, tmp_path):
    rng = random.Random(1)
    random_winners = rng.choices("ABCDEFGH", range(1, 9), k=1500)
    rigged = [*rng.choices("ABCDEFGH", k=60), *"XY" * 10]
    sequences = {
        "busy": random_winners,
        "ring": rigged,
        "shuffled": rng.sample(rigged, len(rigged)),
    }
    pages = [
        award(f"{buyer}{day}", **make_award(buyer, firm, day=day))
        for buyer, firms in sequences.items()
        for day, firm in enumerate(firms)
    ]
    backlog = [{"page_no": n, **page} for n, page in enumerate(pages[1::2])]
    source = write_scrape(tmp_path, aoc_details=pages[::2], aoc_backlog=backlog)
    first, *rest = competition.winner_rotation(spark, source).collect()
    assert first[:5] == ("RING", "X", "Y", 10, 9) and first.expected_handovers == 2.5
    assert first.flagged and len(rest) > 20 and max(row.score for row in rest) < 3


def test_officer_tenders_are_deduplicated_and_ties_break_alphabetically(run):
    wins = [("t1", "B"), ("t1", "B"), ("t2", "A"), ("t3", "-"), ("", "C")]
    awards = [make_award("b", firm, tender_id=tender_id) for tender_id, firm in wins]
    officer_fields = {"organisation_name": "b", "contact_officer_name": "Clerk"}
    notices = [{**officer_fields, "tender_id": tender_id} for tender_id, _ in wins]
    columns = "awarded_tenders top_winner top_share"
    assert run(officers.officer_winner_ties, columns, awards, notices) == [
        (2, "A", 0.5)
    ]


def test_bid_window_is_short_up_to_10079_minutes(run):
    base_fields = {"organisation_name": "b", "epublished_date": time_after_start()}
    deadlines = (
        time_after_start(minutes=minutes) for minutes in (-1, 0, 10_079, 10_080, 20_000)
    )
    notices = [
        {**base_fields, "bid_submission_end_date": deadline} for deadline in deadlines
    ]
    actual = run(
        timing.short_bid_windows, "window_minutes buyer_median_minutes", notices=notices
    )
    assert actual == [(0, 10_079), (10_079, 10_079)]


def test_retender_gap_is_at_most_365_days(run):
    postings = [("t1", 0), ("t1", 5), ("t2", 365), ("t3", 731)]
    base_fields = {"organisation_name": "b", "title": "Roof"}
    tenders = [
        listing("k", **base_fields, tender_id=key, e_published_date=time_after_start(d))
        for key, d in postings
    ]
    actual = run(
        timing.retendered_notices,
        "tender_id previous_tender_id gap_days",
        tenders=tenders,
    )
    assert actual == [("t2", "t1", 365)]


def test_date_order_allows_equal_timestamps_but_flags_one_minute_earlier(run):
    base_fields = {
        "tender_id": "t",
        "bid_submission_end_date": time_after_start(5, 600),
    }
    notices = [
        {**base_fields, "bid_opening_date": time_after_start(5, minutes)}
        for minutes in (600, 599)
    ]
    awards = [make_award("b", day=day, tender_id="t") for day in (5, 4)]
    actual = run(
        timing.date_order_violations, "rule_name minutes_early", awards, notices
    )
    assert actual == [("awarded_before_end", 1440), ("opened_before_end", 1)]


def test_as_of_join_matches_same_day_notice_but_not_next_day(run):
    base_fields = {"organisation_name": "b", "tender_reference_number": "r/1"}
    notices = [
        {**base_fields, "epublished_date": ts}
        for ts in (time_after_start(1), time_after_start(2, 1439), time_after_start(3))
    ]
    awards = [make_award("b", day=day, tender_ref_no="R 1") for day in (0, 2)] + [
        make_award("b", day=9)
    ]
    actual = run(timing.award_notice_as_of, "internal_id notice_id", awards, notices)
    assert actual == [("a0000", None), ("a0001", "n1"), ("a0002", None)]


def test_delay_percentiles_are_not_interpolated(run):
    delays = [-1, 1, 2, 3, 4, 10, 20, 30, 40, 91]
    rows = [
        {
            "internal_id": "k",
            "closing_date": time_after_start(),
            "aoc_date": time_after_start(n),
        }
        for n in delays
    ]
    columns = "negative_delays mean_days median_days p90_days"
    assert run(timing.award_delays, columns, aoc_tenders=rows) == [(1, 20, 4, 40)]


def test_tender_is_cancelled_only_if_all_listings_are_cancelled(run):
    statuses = [
        ("t1", " cancelled"),
        ("t1", "Cancelled"),
        ("t2", "Cancelled"),
        ("t2", None),
    ]
    tenders = [listing("k", tender_id=key, status=status) for key, status in statuses]
    awards = [make_award("b", tender_id=key) for key in ("t1", "t2", "t3")]
    actual = run(
        history.awards_of_cancelled_tenders,
        "tender_id listings",
        awards,
        tenders=tenders,
    )
    assert actual == [("t1", 2)]


def test_top_winners_break_tenth_place_tie_alphabetically(run):
    awards = [make_award("Zeo", firm, 5) for firm in "ABCDEFGHIJKK"]
    assert run(summaries.top_winners_by_state, "winner", awards) == list(
        zip("ABCDEFGHIK")
    )


def test_unreadable_details_reports_reason_per_page(spark, tmp_path):
    pages = {
        "missing": " \n",
        "not_object": "[1.0]",
        "malformed": '{"Tender Type": "Open"} x',
        "no_known_field": '{"Tender Type": null, "tender type": "Open"}',
        "fine": json.dumps({"Tender Type": ""}),
    }
    rows = [
        {"internal_id": reason, "details_json": page} for reason, page in pages.items()
    ]
    actual = profiles.unreadable_details(
        spark, write_scrape(tmp_path, aoc_details=rows)
    ).collect()
    assert len(actual) == 4 and all(row.reason == row.internal_id for row in actual)
