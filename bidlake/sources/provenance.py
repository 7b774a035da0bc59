"""Provenance metadata, stored as a sidecar file that moves with each partition folder."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Mapping
from datetime import UTC, datetime
from functools import cache
from importlib import resources

from pyspark.sql import SparkSession

from bidlake.sources.locations import Location

# Parquet readers ignore files whose name starts with an underscore.
FILE_NAME = "_provenance.json"
UNKNOWN = "UNKNOWN"

# The standard entries of every partition, matching the published dataset.
ENTRY_NAMES = (
    "source_table",
    "year_partition",
    "row_count",
    "scraped_at_min",
    "scraped_at_max",
    "zstd_level",
    "conversion_timestamp",
    "source_url",
    "source_db",
    "source_db_sha256",
    "conversion_script_sha",
    "conversion_script_path",
    "engine_version",
)

# An optional entry that marks the output of a row-limited trial run.
ROW_LIMIT = "row_limit"

_SCRIPT = "plans/conversion.py"
# All modules whose logic affects converted values.
RULE_MODULES = (
    _SCRIPT,
    "plans/specs.py",
    "functions/json_text.py",
    "functions/numbers.py",
    "functions/text.py",
    "functions/times.py",
    "operators/state_tagging.py",
)


def utc_now() -> str:
    return datetime.now(UTC).replace(microsecond=0).isoformat()


@cache
def script_sha() -> str:
    """Return a SHA-1 hash of the source code of all `RULE_MODULES`."""
    sources = (
        (resources.files("bidlake") / name).read_bytes() for name in RULE_MODULES
    )
    return hashlib.sha1(b"\0".join(sources)).hexdigest()


def build_run_entries(spark: SparkSession, zstd_level: int | None) -> dict[str, str]:
    """Build the entries for this run's compression level, timestamp, code and Spark version."""
    return {
        "zstd_level": str(zstd_level or ""),
        "conversion_timestamp": utc_now(),
        "conversion_script_sha": script_sha(),
        "conversion_script_path": f"bidlake/{_SCRIPT}",
        "engine_version": f"spark {spark.version}",
    }


def merge_entries(
    existing: Mapping[str, str], incoming: Mapping[str, str]
) -> dict[str, object]:
    """Merge a partition's existing provenance with that of an appended batch."""
    timestamped = [
        entries for entries in (existing, incoming) if entries["scraped_at_max"]
    ]
    conflicting_keys = (
        k for k in ("source_db", "source_db_sha256") if existing[k] != incoming[k]
    )
    return {
        **existing,
        **incoming,
        **dict.fromkeys(conflicting_keys, UNKNOWN),
        "row_count": int(existing["row_count"]) + int(incoming["row_count"]),
        "scraped_at_min": min(
            (entries["scraped_at_min"] for entries in timestamped), default=""
        ),
        "scraped_at_max": max(
            (entries["scraped_at_max"] for entries in timestamped), default=""
        ),
    }


def validate_entry_names(entries: Mapping[str, object]) -> None:
    """Check that entry names contain only letters, digits and '_', as they become column names."""
    if invalid := [
        name for name in entries if not re.fullmatch(r"\w+", name, re.ASCII)
    ]:
        raise ValueError(
            f"provenance names may hold only letters, digits and '_': {invalid}"
        )


def write_provenance(partition: Location, entries: Mapping[str, object]) -> None:
    validate_entry_names(entries)
    serialized = {
        name: "" if value is None else str(value) for name, value in entries.items()
    }
    (partition / FILE_NAME).write_json(serialized)


def read_provenance(partition: Location) -> dict[str, str]:
    """Return a partition's provenance entries, or an empty dict if its write never completed."""
    return (partition / FILE_NAME).read_json() or {}
