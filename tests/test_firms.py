"""Entity resolution and partnership tests. Names and addresses are fake; typos are intentional."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from bidlake.network.identities import core_name, resolve_bidder_identities
from bidlake.network.joint_awards import joint_award_cores
from tests.builders import award, make_df, write_scrape
from tests.compare import assert_matches_sql

MILL = "12 Mill Lane, Zeo"
QUAY = "4 Old Quay, Olvane"


def test_merges_name_variants_but_not_distinct_firms_at_same_address(spark, tmp_path):
    wins = [
        *[("Karuvel Engineering Pvt. Ltd.", MILL)] * 3,
        ("M/s Karuvel Engg", None),
        ("Messrs. Karu Vel Engineering Private Limited", "NA"),
        ("Karuvell Engineering Ltd", MILL),
        ("Karuvell Enginering", MILL.upper()),
        ("Baruvel Engineering", "-"),
        ("Daruvel Engineering", QUAY),
        ("Daruvel Engineering and Sons, Teva Traders", MILL),
        ("Teva Traders", MILL),
        ("Karuvel Traders", MILL),
        ("Ltd", None),
        ("-", MILL),
    ]
    pages = [
        award(
            f"k{n}",
            selected_bidders=name,
            selected_bidder_address=address,
            contract_value=10,
        )
        for n, (name, address) in enumerate(wins)
    ]
    source = write_scrape(tmp_path, aoc_details=[*pages, {"internal_id": "blank"}])
    names_by_firm = defaultdict(set)
    for row in resolve_bidder_identities(spark, source).collect():
        names_by_firm[
            row.firm, row.firm_spellings, row.firm_awards, row.firm_value
        ].add(row.winner)
    assert names_by_firm == {
        ("KARUVEL ENGINEERING PVT LTD", 6, 8, 80): {
            "KARUVEL ENGINEERING PVT LTD",
            "M S KARUVEL ENGG",
            "MESSRS KARU VEL ENGINEERING PRIVATE LIMITED",
            "KARUVELL ENGINEERING LTD",
            "KARUVELL ENGINERING",
            "BARUVEL ENGINEERING",
        },
        ("DARUVEL ENGINEERING", 2, 2, 15): {
            "DARUVEL ENGINEERING",
            "DARUVEL ENGINEERING AND SONS",
        },
        ("TEVA TRADERS", 1, 2, 15): {"TEVA TRADERS"},
        ("KARUVEL TRADERS", 1, 1, 10): {"KARUVEL TRADERS"},
        ("LTD", 1, 1, 10): {"LTD"},
    }


def test_core_name_strips_multiple_titles_and_legal_suffixes(spark):
    names = zip(
        [
            "THE M S MESSRS SHRI MR TEVA AND SONS CO PVT LTD INC LLP",
            "THE CO LTD",
            "TESCO",
        ]
    )
    core_names_df = make_df(spark, names, "name string").select(core_name("name"))
    assert core_names_df.collect() == [("TEVA",), ("CO",), ("TESCO",)]


def test_large_joint_award_counts_towards_partnerships(spark, tmp_path):
    rng = random.Random(12)
    firms = [f"Firm {n}" for n in range(400)]
    teams = [firms, *(rng.sample(firms[:30], rng.randint(2, 5)) for _ in range(25))]
    pages = [
        award(f"k{n}", selected_bidders=",".join(team)) for n, team in enumerate(teams)
    ]
    source = write_scrape(tmp_path, aoc_details=pages)
    assert assert_matches_sql(
        joint_award_cores(spark, source), joint_award_cores, source
    ).num_rows


def test_repeated_large_team_is_not_expanded_into_pairs(spark, tmp_path):
    large_team = ",".join(f"Firm {n}" for n in range(30_000))
    teams = [large_team, large_team, "Firm 0, Outsider", "Outsider, Firm 0"]
    pages = [award(f"k{n}", selected_bidders=team) for n, team in enumerate(teams)]
    core_rows = joint_award_cores(
        spark, write_scrape(tmp_path, aoc_details=pages)
    ).collect()
    assert Counter(row[1:] for row in core_rows) == {
        (29_999, 29_999, 2): 29_999,
        (30_000, 29_999, 4): 1,
    }


def test_awards_with_external_partners_do_not_split_large_team(spark, tmp_path):
    firms = [f"Firm {n}" for n in range(20_000)]
    teams = [",".join(firms)] * 2 + [f"{firm}, Helper of {firm}" for firm in firms] * 2
    pages = [award(f"k{n}", selected_bidders=team) for n, team in enumerate(teams)]
    core_rows = joint_award_cores(
        spark, write_scrape(tmp_path, aoc_details=pages)
    ).collect()
    assert Counter(row[1:] for row in core_rows) == {(20_000, 19_999, 4): 20_000}


def test_k_core_matches_sql_when_all_teams_are_treated_as_large(spark, awkward_scrape):
    core_df = joint_award_cores(spark, awkward_scrape, crowd=0)
    assert_matches_sql(core_df, joint_award_cores, awkward_scrape)
