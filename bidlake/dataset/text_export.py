"""Export a raw table to text files and verify that it round-trips unchanged."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from bidlake.errors import LandingError
from bidlake.operators.digests import content_digest
from bidlake.operators.reuse import union_all
from bidlake.plans.specs import AOC_TENDERS, SOURCE_SCHEMAS
from bidlake.session import map_concurrently
from bidlake.sources.landing import CSV, JSONL, read_landing, write_landing
from bidlake.sources.locations import PathLike
from bidlake.sources.scrape import Scrape
from bidlake.sources.scratch import output_location

FORMATS = (CSV, JSONL)


def load_text_landing(
    spark: SparkSession,
    source_dir: PathLike,
    target: PathLike | None = None,
    table: str = AOC_TENDERS.name,
) -> DataFrame:
    """Export all raw rows as CSV and JSON Lines, and return the rows read back from both.

    The folders `<table>.csv` and `<table>.jsonl` under `target` can each be used as a conversion
    source. Raises `LandingError` if the content of either differs from the source table.
    """
    rows = Scrape(spark, source_dir).table(table)
    folder = output_location(spark, target, "landing")

    def tag_format(df: DataFrame, fmt: str) -> DataFrame:
        return df.select(lit(fmt).alias("file_format"), "*")

    def round_trip(fmt: str) -> DataFrame:
        landing_dir = folder / f"{table}.{fmt}"
        write_landing(rows, landing_dir, fmt)
        return tag_format(
            read_landing(spark, landing_dir, fmt, SOURCE_SCHEMAS[table]), fmt
        )

    reloaded = union_all(map_concurrently(spark, round_trip, FORMATS))
    combined = reloaded.unionByName(tag_format(rows, "source"))
    digest = content_digest(combined, "file_format")
    digests = dict(combined.groupBy("file_format").agg(digest).collect())
    if mismatched_formats := [
        fmt for fmt in FORMATS if digests.get(fmt) != digests.get("source")
    ]:
        raise LandingError(
            f"{table} does not load back unchanged from {mismatched_formats}"
        )
    return reloaded
