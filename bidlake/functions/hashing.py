"""Row hashes that let comparisons shuffle 16 bytes instead of the full row."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, concat_ws, expr, lit, md5


def row_hash(columns: Iterable[str]) -> Column:
    """Return a 128-bit hash of the columns, sorted by name, as a struct of `high` and `low`.

    Spark's hash skips nulls, so a null indicator is also hashed for each column.
    """
    hash_args = ", ".join(f"`{name}` IS NULL, `{name}`" for name in sorted(columns))
    return expr(
        f"struct(xxhash64(1, {hash_args}) AS high, xxhash64(2, {hash_args}) AS low)"
    )


def row_checksum(columns: Iterable[str]) -> Column:
    """Return a 64-bit hash of the columns, cast to decimal so it sums exactly without overflow."""
    return row_hash(columns)["high"].cast("decimal(28)")


def set_hash(*columns: str) -> Column:
    """Aggregate rows into an order-independent hash string.

    Row hashes are summed exactly. Unlike with XOR, duplicate rows do not cancel out.
    """
    hashed = row_hash(columns)
    return concat_ws(
        "|", *(F.sum(hashed[half].cast("decimal(28)")) for half in ("high", "low"))
    )


def seeded_hash(key: Column | str, seed: int) -> Column:
    """Return a deterministic pseudo-random sort key, reproducible in any engine with MD5."""
    return md5(concat(lit(f"{seed}|"), key))
