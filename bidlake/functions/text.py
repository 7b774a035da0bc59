"""Text normalization for name matching, and related column functions.

The patterns use POSIX classes such as `\\P{Alnum}`. They are ASCII-only in Java, as these
functions require, and match several times faster than the equivalent explicit character ranges.
"""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    rlike,
    sort_array,
    split,
    transform,
    translate,
    trim,
    upper,
)


def empty_to_null(text: Column | str) -> Column:
    return nullif(text, lit(""))


def extract_first_group(text: Column | str, pattern: str) -> Column:
    """Extract the first capture group of `pattern` from `text`; null if there is no match."""
    return empty_to_null(regexp_extract(text, pattern, 1))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only ASCII whitespace."""
    return ~coalesce(rlike(text, lit(r"\S")), lit(False))


def ascii_upper(text: Column | str) -> Column:
    """Uppercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def _normalize_words(text: Column | str) -> Column:
    # Replace non-ASCII letters first; otherwise uppercasing would turn U+00DF into ASCII 'SS'.
    return upper(regexp_replace(text, r"\P{Alnum}+", " "))


def normal_form(text: Column | str) -> Column:
    """Normalize to uppercase ASCII words separated by single spaces; null if there are none."""
    return empty_to_null(trim(_normalize_words(text)))


def normalize_and_pad(text: Column | str) -> Column:
    """Normalize the text and pad it so that every word has a space on both sides."""
    return concat(lit(" "), _normalize_words(text), lit(" "))


def distinct_words(text: Column | str) -> Column:
    """Return the distinct words of the normalized text; null if there are none."""
    return array_distinct(split(normal_form(text), " "))


def firm_names(text: Column | str) -> Column:
    """Split a comma-separated list of firms into sorted, distinct, normalized names."""
    names = transform(split(text, ","), lambda name: trim(_normalize_words(name)))
    return sort_array(array_distinct(array_remove(names, "")))


def sole_firm_name(text: Column | str) -> Column:
    """Return the only distinct firm in a comma-separated list; null if it has none or several."""
    return extract_first_group(array_join(firm_names(text), ","), r"^([^,]+)\z")


def number_shape(text: Column | str) -> Column:
    """Return the format mask of a number, e.g. 'Rs. 750' becomes 'a. 9'."""
    return regexp_replace(regexp_replace(text, r"\p{Alpha}+", "a"), r"\d+", "9")


def time_shape(text: Column | str) -> Column:
    """Return the per-digit format mask of a timestamp, e.g. '07-Aug-2019' becomes '99-a-9999'."""
    return regexp_replace(regexp_replace(text, r"\p{Alpha}+", "a"), r"\d", "9")
