"""Reference queries in DuckDB SQL, used to cross-check each report's Spark plan.

The query for report `name` is in `sql/name.sql` in the report's package. It reads the raw tables
as views, may use the tables in `sql/terms.sql` and the macros below, and is not designed to scale.
A query that cannot produce some columns, such as file sizes, notes this in a comment.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from bidlake.plans.specs import DETAIL_TABLES

PARTIAL_MARKER = "-- Leaves out:"

_SPACE = r"[ \t\n\x0B\f\r]"
_PORTAL_TIME = (
    rf"CASE WHEN regexp_full_match(#, '{_SPACE}*\d\d?-[A-Za-z]{{3}}-\d{{1,4}}{_SPACE}+"
    rf"\d\d?:\d\d?{_SPACE}+[AaPp][Mm]{_SPACE}*') THEN try_strptime(#, '%d-%b-%Y %I:%M %p') END"
)
_VALID_TIME = (
    f"CASE WHEN year({_PORTAL_TIME}) BETWEEN 2000 AND 2030 THEN {_PORTAL_TIME} END"
)

# Queries call a macro as `@macro(column)`; '#' is the placeholder for that column.
_SQL_MACROS = {
    "kept": "# <> 'test_id_1'",
    "normal_form": "nullif(upper(trim(regexp_replace(#, '[^A-Za-z0-9]+', ' ', 'g'))), '')",
    "amount": "try_cast(regexp_replace(#, '[^0-9.-]', '', 'g') AS DOUBLE)",
    "count": "try_cast(regexp_replace(#, '[^0-9-]', '', 'g') AS INTEGER)",
    "portal_time": _PORTAL_TIME,
    "sound_time": _VALID_TIME,
    "sound_day": f"CAST({_VALID_TIME} AS DATE)",
    "scrape_time": (
        r"CASE WHEN regexp_full_match(#, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\.\d{1,6}')"
        " THEN try_strptime(#, '%Y-%m-%d %H:%M:%S.%f') END"
    ),
    "without_offset": r"regexp_replace(#, '[+-]\d\d(:?\d\d)?$', '')",
    "year_label": (
        "CASE WHEN # BETWEEN 2000 AND 2030 THEN CAST(# AS VARCHAR) WHEN # > 2030"
        " THEN 'future_typo' WHEN # < 2000 THEN 'pre_2000' ELSE 'unparsed' END"
    ),
    "json_object": "CASE WHEN json_valid(#) THEN CASE WHEN json_type(#) = 'OBJECT' THEN # END END",
}


def _shared_sql() -> str:
    json_keys = [
        (spec.name, [field.key for field in spec.fields]) for spec in DETAIL_TABLES
    ]
    template = (Path(__file__).parent / "sql" / "terms.sql").read_text()
    return template.replace("@captions", ", ".join(map(repr, json_keys)))


def cross_check_sql(report: Callable) -> str | None:
    """Return the report's runnable reference query with macros expanded, or None if it has none."""
    path = Path(inspect.getfile(report)).parent / "sql" / f"{report.__name__}.sql"
    if not path.exists():
        return None
    return re.sub(
        r"@(\w+)\(([\w.]+)\)",
        lambda match: f"({_SQL_MACROS[match[1]].replace('#', match[2])})",
        f"{_shared_sql()}\nSELECT * FROM (\n{path.read_text()})",
    )
