"""Compare sketches with exact results, using enough synthetic awards to force approximation."""

from __future__ import annotations

import random
from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from bidlake.sketches.estimates import (
    approx_distinct_winners,
    approx_frequent_winners,
    approx_value_quantiles,
    roll_up_winners,
)
from tests.builders import award, portal_time, write_scrape


@pytest.fixture(scope="module")
def awards() -> list[tuple[str | None, int, set[str], int]]:
    """Generate synthetic awards as (state, year, winners, value) tuples."""
    rng = random.Random(11)

    def sample_firm() -> str:
        frequent = f"F{int(rng.paretovariate(0.6))}"
        rare = f"R{rng.getrandbits(17)}"
        return frequent if rng.random() < 0.4 else rare

    return [
        (
            rng.choice(["Zeo", "Zeo", "Olvane", None]),
            rng.choice([2020, 2021]),
            {sample_firm() for _ in range(3)},
            rng.choice([1000, rng.randint(1, 10**7)]),
        )
        for _ in range(25_000)
    ]


@pytest.fixture(scope="module")
def scrape(awards, tmp_path_factory):
    pages = [
        award(
            f"k{n}",
            organisation_name=state,
            published_date=portal_time(year),
            selected_bidders=", ".join(winners).lower(),
            contract_value=value,
        )
        for n, (state, year, winners, value) in enumerate(awards)
    ]
    invalid_pages = [
        award("none", selected_bidders="-", contract_value="0"),
        {"internal_id": "empty"},
    ]
    return write_scrape(
        tmp_path_factory.mktemp("many"), aoc_details=pages + invalid_pages
    )


def test_distinct_winners_are_within_five_percent_at_every_grain(
    spark, scrape, awards, tmp_path
):
    rows = approx_distinct_winners(spark, scrape, tmp_path / "sketches").collect()
    assert Counter(row.grain for row in rows) == {"state_year": 6, "state": 3, "all": 1}
    for row in rows:
        winner_sets = [
            winners
            for state, year, winners, _ in awards
            if (row.grain == "all" or state == row.state)
            and row.year_label in (None, str(year))
        ]
        assert row.awards == len(winner_sets)
        assert row.approx_winners == pytest.approx(
            len(set().union(*winner_sets)), rel=0.05
        )

    sketches_2020_df = spark.read.parquet(str(tmp_path / "sketches")).filter(
        "year_label = '2020'"
    )
    exact = len(
        set().union(*(winners for _, year, winners, _ in awards if year == 2020))
    )
    estimate = (
        roll_up_winners(sketches_2020_df).filter("grain = 'all'").first().approx_winners
    )
    assert estimate == pytest.approx(exact, rel=0.05)


def test_percentile_rank_error_is_within_half_a_percent(spark, scrape, awards):
    rows = approx_value_quantiles(spark, scrape).collect()
    assert len(rows) == 15
    for row in rows:
        values = sorted(value for state, _, _, value in awards if state == row.state)
        quantile = row.percentile / 100
        assert (row.awards, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        assert bisect_left(values, row.approx_value) <= (quantile + 0.005) * len(values)
        assert bisect_right(values, row.approx_value) >= (quantile - 0.005) * len(
            values
        )


def test_all_frequent_winners_are_found_with_counts_within_tolerance(
    spark, scrape, awards
):
    wins = Counter(winner for _, _, winners, _ in awards for winner in winners)
    rows = approx_frequent_winners(spark, scrape).collect()
    total = wins.total()
    assert {row.winner for row in rows} >= {
        name for name in wins if wins[name] >= 0.005 * total
    }
    for row in rows:
        assert row.total_wins == total and wins[row.winner] >= 0.004 * total
        assert row.approx_wins == pytest.approx(wins[row.winner], abs=0.001 * total)


@pytest.mark.parametrize(
    "estimate",
    [approx_distinct_winners, approx_value_quantiles, approx_frequent_winners],
)
def test_empty_input_returns_empty_result(spark, tmp_path, estimate):
    assert estimate(spark, write_scrape(tmp_path)).isEmpty()
