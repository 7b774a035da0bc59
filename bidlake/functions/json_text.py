"""Strict JSON parsing: a page is valid only if it is exactly one complete object."""

from __future__ import annotations

import json
import uuid

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    from_json,
    get,
    lit,
    regexp_replace,
    size,
    transform_values,
    when,
)

from bidlake.functions.binding import let

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# Randomly generated per process so it cannot collide with page content. Never appears in output.
_SENTINEL = f"m{uuid.uuid4().hex}"

_MAY_HOLD_NUMBER = r'"\s*+:\s*+[-\d\[]'
_UP_TO_NUMBER = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)'
_NUMBER = r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,}\]])"


def _object_members(text: Column) -> Column:
    """Parse a JSON object into a map, rejecting trailing content.

    Spark stops parsing after the first value and ignores the rest. To detect this, wrap the text
    in an array and require the parser to reach a sentinel as the second element.
    """
    wrapped = concat(lit("["), text, lit(f',{{"{_SENTINEL}":""}}]'))

    def unwrap_if_complete(items: Column) -> Column:
        return when(
            (size(items) == 2) & get(items, 1)[_SENTINEL].isNotNull(), get(items, 0)
        )

    return let(
        from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS),
        unwrap_if_complete,
    )


def json_members(text: Column | str) -> Column:
    """Parse top-level members into a string map; null unless `text` is one complete JSON object.

    Looking up a duplicate key returns its first value. Numbers keep their original format: the
    parser would turn 12345678.50 into '1.23456785E7', so they are parsed as sentinel-wrapped
    strings.
    """
    text = col(text) if isinstance(text, str) else text
    quoted = regexp_replace(
        text, _UP_TO_NUMBER + _NUMBER, f'$1"{_SENTINEL}$2{_SENTINEL}"'
    )

    def strip_sentinels(members: Column) -> Column:
        return transform_values(
            members, lambda _, v: regexp_replace(v, f'"?{_SENTINEL}"?', "")
        )

    def parse(has_number: Column) -> Column:
        parsed = _object_members(when(has_number, quoted).otherwise(text))
        return let(
            parsed, lambda obj: when(has_number, strip_sentinels(obj)).otherwise(obj)
        )

    return let(text.rlike(_MAY_HOLD_NUMBER), parse)


def is_json_value(text: Column | str) -> Column:
    """Check whether `text` is exactly one complete JSON value of any type."""
    members = json_members(concat(lit('{"value":'), text, lit("}")))
    return size(members).eqNullSafe(1)


def text_array(values: list[str]) -> Column:
    """Build a constant string array from a single literal instead of one call per value."""
    return from_json(lit(json.dumps(values)), "array<string>")
