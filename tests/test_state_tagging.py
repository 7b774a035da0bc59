from __future__ import annotations

import json
import random

import pytest
from pyspark.sql.functions import col

from bidlake.operators.state_tagging import MAX_INLINE_ENTRIES, StateDictionary
from bidlake.session import create_report_df
from bidlake.sources.scrape import Scrape
from tests.builders import STATES, SYNONYMS, write_scrape

BOTH_PLANS = pytest.mark.parametrize(
    "inline_limit", [MAX_INLINE_ENTRIES, 3], ids=["inline", "join"]
)


def tag_texts(
    spark, scrape_dir, texts, inline_limit=MAX_INLINE_ENTRIES, min_length=0
) -> dict:
    scrape = Scrape(spark, scrape_dir)
    tables = scrape.table("state_names"), scrape.table("state_synonyms")
    dictionary = StateDictionary(lambda: tables, min_length, inline_limit)
    df = create_report_df(spark, ({"text": text} for text in texts), "text string")
    tagged_rows = dictionary.tag(df, col("text")).collect()
    assert len(tagged_rows) == len(texts)
    return dict(tagged_rows)


@BOTH_PLANS
def test_tags_longest_whole_word_match_at_any_position(spark, tmp_path, inline_limit):
    cases = {
        "Zeo office, velmora--UPLANDS": "Velmora Uplands",
        "West Olvane": "West Olvane",
        "West Olvane North": "Olvane",
        "Port Zeo": "Zeo",
        "Govt. of W.O.": "West Olvane",
        "Depot at town": "Olvane",
        "Zeolite Atrium": None,
        "Roads Division": None,
        "": None,
        None: None,
    }
    assert tag_texts(spark, write_scrape(tmp_path), list(cases), inline_limit) == cases


@BOTH_PLANS
def test_min_length_excludes_short_search_terms(spark, tmp_path, inline_limit):
    actual = tag_texts(
        spark, write_scrape(tmp_path), ["at", "Zeo"], inline_limit, min_length=3
    )
    assert actual == {"at": None, "Zeo": "Zeo"}


@BOTH_PLANS
def test_tagging_matches_brute_force_search(spark, tmp_path, inline_limit):
    rng = random.Random(3)

    def make_phrase(max_words: int) -> str:
        return " ".join(
            rng.choices(["A", "AB", "B", "BA", "C1"], k=rng.randint(1, max_words))
        )

    entries = {make_phrase(3): rng.choice(list(STATES)) for _ in range(25)}
    synonyms = [
        {"spelling": spelling, "state_name": state, "list_pos": position}
        for position, (spelling, state) in enumerate(entries.items())
    ]
    texts = [make_phrase(6) for _ in range(300)]
    sorted_terms = sorted(entries, key=len, reverse=True)
    expected = {
        t: next(
            (entries[term] for term in sorted_terms if f" {term} " in f" {t} "), None
        )
        for t in texts
    }
    scrape_dir = write_scrape(tmp_path, state_synonyms=synonyms)
    assert tag_texts(spark, scrape_dir, texts, inline_limit) == expected


def test_empty_dictionary_returns_null_state(spark, tmp_path):
    assert tag_texts(spark, write_scrape(tmp_path, state_names=[]), ["Zeo"]) == {
        "Zeo": None
    }


def test_json_and_table_dictionaries_have_same_search_terms(spark, tmp_path):
    from_tables = Scrape(spark, write_scrape(tmp_path / "tables")).dictionary
    states = {name: {"code": code} for name, code in STATES.items()}
    document = {"about": "a made-up country", "states": states, "synonyms": SYNONYMS}
    (tmp_path / "states.json").write_text(json.dumps(document, indent=2))
    from_json = Scrape(spark, tmp_path).dictionary
    assert sorted(from_json.needles().collect()) == sorted(
        from_tables.needles().collect()
    )
