"""Parse manually entered amounts and counts from the portal.

Cleaning only strips characters, with no heuristics: 'Rs. 750' becomes 0.75 and '900/-' becomes
null. `quality.profiles.numeric_cleaning_audit` reports how often that happens. The cleaned text is
validated with a regex before casting, because a failed cast costs an exception per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, when

from bidlake.functions.text import extract_first_group

AMOUNT = "amount"
COUNT = "count"
SQL_TYPES = {AMOUNT: "double", COUNT: "int"}


def clean_amount(text: Column | str) -> Column:
    """Keep only digits, '.' and '-', then cast to double; null if invalid."""
    cleaned = regexp_replace(text, r"[^\d.-]+", "")
    return extract_first_group(cleaned, r"^(-?(?:\d++\.?\d*+|\.\d++))\z").try_cast(
        "double"
    )


def clean_count(text: Column | str) -> Column:
    """Keep only digits and '-', then cast to a 32-bit integer; null if invalid."""
    cleaned = regexp_replace(text, r"[^\d-]+", "")
    return extract_first_group(cleaned, r"^(-?\d++)\z").try_cast("int")


def cast_text(text: Column, target_type: str) -> Column:
    """Parse text as an amount or count, or cast it as is to a SQL type; null if invalid."""
    if target_type == AMOUNT:
        return clean_amount(text)
    if target_type == COUNT:
        return clean_count(text)
    return text if target_type == "string" else text.try_cast(target_type)


def is_plain_number(text: Column, target_type: str) -> Column:
    """Check whether the text is a plain amount or count that needs no cleaning."""
    return text.rlike(r"^-?\d++(\.\d++)?\z" if target_type == AMOUNT else r"^-?\d++\z")


def if_positive(number: Column) -> Column:
    return when(number > 0, number)
