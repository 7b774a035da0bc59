"""Tag text with the state it mentions, using a dictionary of state names and synonyms.

A search term (`needle`) is an uppercase name or synonym, matched as whole words against the
normalized text. Multiple matches are ranked by longest term, then names before synonyms, then
dictionary order. The position of the match in the text is ignored.
"""

from __future__ import annotations

import threading
from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    array_position,
    col,
    element_at,
    explode,
    length,
    lit,
    min_by,
    regexp_extract_all,
    split,
    substring_index,
    transform,
)

from bidlake.functions.json_text import text_array
from bidlake.functions.text import ascii_upper, normal_form, normalize_and_pad
from bidlake.operators.joins import lookup_join

# Dictionaries with up to this many entries are inlined into the plan; larger ones are joined.
MAX_INLINE_ENTRIES = 2_000


class StateDictionary:
    """Search terms for state tagging. The lookup tables are loaded lazily on first use.

    Args:
        loader: returns the names table (`state_name`, `state_code`, `state_type`, `list_pos`)
            and the synonyms table (`spelling`, `state_name`, `list_pos`).
        min_needle_length: exclude shorter terms, which are often common words such as 'AT'.
    """

    def __init__(
        self,
        loader: Callable[[], tuple[DataFrame, DataFrame]],
        min_needle_length: int = 0,
        max_inline_entries: int = MAX_INLINE_ENTRIES,
    ):
        self._load = loader
        self._min_needle_length = min_needle_length
        self._max_inline_entries = max_inline_entries
        self._compiling = threading.Lock()

    def without_needles_below(self, min_length: int) -> StateDictionary:
        return StateDictionary(self._load, min_length, self._max_inline_entries)

    @cached_property
    def _tables(self) -> tuple[DataFrame, DataFrame]:
        return self._load()

    @property
    def states(self) -> DataFrame:
        return self._tables[0].selectExpr(
            "state_name AS state", "state_code", "state_type"
        )

    def _entries(self) -> DataFrame:
        """Return all names and synonyms, including duplicates and synonyms of unknown states."""
        names, synonyms = self._tables
        spellings = names.selectExpr(
            "state_name AS spelling", "state_name", "list_pos", "0 AS kind"
        )
        spellings = spellings.unionByName(synonyms.withColumn("kind", lit(1)))
        return spellings.withColumn("needle", ascii_upper("spelling")).selectExpr(
            "needle",
            "state_name AS state",
            "struct(-length(needle) AS brevity, kind, list_pos, needle, state_name) AS precedence",
            r"needle RLIKE r'[^A-Z0-9 ]|^ | \z|  |^\z' AS dead",
        )

    def needles(self) -> DataFrame:
        """Return one row per `needle` and `state`.

        The lowest `precedence` ranks first. `dead` flags terms that are not normalized and can
        never match.
        """
        entries = self._entries().filter(length("needle") >= self._min_needle_length)
        valid_df = entries.join(self.states, "state", "left_semi")
        return valid_df.groupBy("needle", "state", "dead").agg(
            F.min("precedence").alias("precedence")
        )

    def matches(self, df: DataFrame, normalized_col: str) -> DataFrame:
        """Join each row of `df` to every search term found in its `normalized_col` text.

        Candidate matches come from an equi-join on the term's first word.
        """
        terms = self.needles().filter("NOT dead").drop("dead")
        terms = terms.withColumn("_word", substring_index("needle", " ", 1))
        tokens = df.withColumn(
            "_word", explode(array_distinct(split(normalized_col, " ")))
        )
        whole_word_match = (
            f"contains(concat(' ', {normalized_col}, ' '), concat(' ', needle, ' '))"
        )
        return (
            lookup_join(tokens, terms, ["_word"], "inner")
            .filter(whole_word_match)
            .drop("_word")
        )

    def tag(self, df: DataFrame, text: Column, output_col: str = "state") -> DataFrame:
        """Set `output_col` to the state found in `text`, or null. Tag streams per micro-batch."""
        with self._compiling:
            state_by_term = self._inline_needles
        if state_by_term is not None:
            return df.withColumn(output_col, _best_state_match(text, state_by_term))
        df = df.withColumn("_form", normal_form(text))
        matches = self.matches(df.select("_form").distinct(), "_form")
        states = matches.groupBy("_form").agg(
            min_by("state", "precedence").alias("_state")
        )
        tagged_df = lookup_join(df, states, ["_form"])
        return tagged_df.withColumn(output_col, col("_state")).drop("_form", "_state")

    @cached_property
    def _inline_needles(self) -> dict[str, str] | None:
        """Map matchable terms to states in precedence order; None if too many to inline."""
        entries = self._entries().limit(self._max_inline_entries + 1).collect()
        if len(entries) > self._max_inline_entries:
            return None
        known_states = {entry.state for entry in entries if entry.precedence.kind == 0}
        state_by_term: dict[str, str] = {}
        for entry in sorted(entries, key=lambda entry: entry.precedence):
            meets_min_length = len(entry.needle) >= self._min_needle_length
            if entry.state in known_states and meets_min_length and not entry.dead:
                state_by_term.setdefault(entry.needle, entry.state)
        return state_by_term


def _build_alternation_pattern(terms: Iterable[str]) -> str:
    """Build a regex that groups terms by first character and tries each group's terms in order."""
    suffixes_by_prefix = defaultdict(list)
    for term in terms:
        suffixes_by_prefix[term[0]].append(term[1:])
    return "|".join(
        f"{prefix}(?:{'|'.join(suffixes)})"
        for prefix, suffixes in suffixes_by_prefix.items()
    )


def _best_state_match(text: Column, state_by_term: dict[str, str]) -> Column:
    """Return the state of the highest-ranked matching term, scanning the text once.

    A lookahead captures the best term starting at each word, including overlapping matches. The
    highest-ranked of those is the best match overall.
    """
    if not state_by_term:
        return lit(None).cast("string")
    matches = regexp_extract_all(
        normalize_and_pad(text),
        lit(f" (?=({_build_alternation_pattern(state_by_term)}) )"),
        1,
    )
    terms = text_array(list(state_by_term))
    best_rank = array_min(transform(matches, lambda term: array_position(terms, term)))
    return element_at(text_array(list(state_by_term.values())), best_rank.cast("int"))
