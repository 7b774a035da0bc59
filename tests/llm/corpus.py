"""Builders for small test corpora. All texts, even deliberately corrupted ones, are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.builders import make_df

SYLLABLES = ("ka", "ro", "mi", "ten", "sul", "ba", "dor", "é", "vi", "lun", "pe", "osh")

# Names that collide with the operators' internal helper columns.
CONFLICTING_COLUMNS = (
    "row record key text_hash tag digest place first class lines content range run size draw rate "
    "copies bytes offset signature features"
).split()


def generate_text(
    seed: object, num_words: int, syllables: Iterable[str] = SYLLABLES
) -> str:
    rng, syllables = random.Random(str(seed)), list(syllables)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_words(text: str, num_words: int, seed: object) -> str:
    """Return `text` with `num_words` randomly chosen words replaced."""
    rng = random.Random(str(seed))
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_words):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a multi-partition DataFrame with `doc_id`, `text` and the `extra_schema` columns.

    Columns with conflicting names are added to expose collisions in the operators.
    """
    df = make_df(
        spark,
        rows,
        ", ".join(filter(None, ["doc_id bigint, text string", extra_schema])),
    )
    extra_cols = {name: lit(name) for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    return df.repartition(3).withColumns(
        extra_cols | {"tags": create_map(lit(1), lit(2))}
    )


def sorted_tuples(rows: Iterable[Iterable]) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
