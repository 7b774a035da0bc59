"""Build small test scrapes. All names, addresses and deliberately malformed text are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from bidlake.plans.specs import AOC_DETAILS, SOURCE_SCHEMAS, TENDER_DETAILS, TableSpec
from bidlake.session import create_report_df

_ARROW_TYPES = {"string": pa.string(), "bigint": pa.int64(), "binary": pa.binary()}

STATES = {"Velmora Uplands": "VU", "Olvane": "OL", "West Olvane": "WO", "Zeo": "ZE"}
SYNONYMS = {
    "Velmora": "Velmora Uplands",
    "AT": "Olvane",
    "W.O.": "West Olvane",
    "W O": "West Olvane",
    "olvane": "Olvane",
    "Port Zeo": "Zeo",
    "PORT ZEO": "Olvane",
    "Division": "No Such State",
    "Olvane North": "Olvane",
}


def make_df(spark: SparkSession, rows: Iterable[tuple], columns: str) -> DataFrame:
    names = [column.split()[0] for column in columns.split(", ")]
    return create_report_df(spark, (dict(zip(names, row)) for row in rows), columns)


def write_table(path: Path, table_name: str, rows: Iterable[dict]) -> None:
    columns = (column.split() for column in SOURCE_SCHEMAS[table_name].split(", "))
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def write_scrape(folder: Path, **tables: Iterable[dict]) -> Path:
    """Write the given tables and the test state dictionary. Other tables are written empty."""
    dictionary = {
        "state_names": [
            {"state_name": name, "state_code": code, "list_pos": position}
            for position, (name, code) in enumerate(STATES.items(), 1)
        ],
        "state_synonyms": [
            {"spelling": spelling, "state_name": state, "list_pos": position}
            for position, (spelling, state) in enumerate(SYNONYMS.items(), 1)
        ],
    }
    for name in SOURCE_SCHEMAS:
        write_table(
            folder / f"{name}.parquet", name, {**dictionary, **tables}.get(name, ())
        )
    return folder


def portal_time(value: date | datetime | int) -> str:
    """Format a date or datetime as a portal timestamp. An integer means May 4 of that year."""
    value = date(value, 5, 4) if isinstance(value, int) else value
    return value.strftime("%d-%b-%Y %I:%M %p")


def _make_page(spec: TableSpec, key: str, values: dict) -> dict:
    metadata = {name: values.pop(name, None) for name in ("tender_id", "scraped_at")}
    details = {
        (field.key if (field := spec.field(n)) else n): v for n, v in values.items()
    }
    return {"internal_id": key, **metadata, "details_json": json.dumps(details)}


def award(key: str, **values: object) -> dict:
    """Build an award page record from values keyed by flattened column name."""
    return _make_page(AOC_DETAILS, key, values)


def notice(key: str, **values: object) -> dict:
    """Build a tender page record from values keyed by flattened column name."""
    return _make_page(TENDER_DETAILS, key, values)


def listing(key: str | None, year: int | None = None, **values: object) -> dict:
    """Build a tender listing published in `year`, or with an unparseable date if it is omitted."""
    return {
        "internal_id": key,
        "e_published_date": portal_time(year) if year else "soon",
        **values,
    }


def file_contents(folder: Path) -> dict[str, bytes]:
    """Return the bytes of each file in a table's active partitions, for detecting changes."""
    files = (path for path in folder.glob("*=*/*") if path.is_file())
    return {str(path.relative_to(folder)): path.read_bytes() for path in files}
