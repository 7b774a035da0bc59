"""Ingest downloaded JSON Lines files of tender listings and quarantine invalid input.

    <folder>/tenders/      converted listings, in the standard tree layout
    <folder>/quarantine/   rejected files and invalid lines, with their raw text
    <folder>/files/        name and SHA-256 of each processed file

A file is marked as processed last, and every row records its source file. Loads are therefore
idempotent: rerunning an interrupted load writes only the missing data.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, sha2, when

from bidlake.dataset.checksums import parse_checksum_list
from bidlake.functions.json_text import json_members
from bidlake.functions.text import is_blank
from bidlake.operators.joins import lookup_join
from bidlake.operators.reuse import union_all
from bidlake.operators.state_tagging import StateDictionary
from bidlake.plans.conversion import convert_rows, is_valid_record
from bidlake.plans.specs import KEY, TENDERS, YEAR_LABEL
from bidlake.session import run_concurrently
from bidlake.sources.locations import Location, PathLike
from bidlake.sources.partitioned import PartitionedTable
from bidlake.sources.scrape import Scrape
from bidlake.sources.scratch import output_location, temporary_table
from bidlake.sources.tree import ConvertedTable
from bidlake.sources.writers import FileFormat

_LINE_KEY = ("file_name", "line_no")
_LINE_SCHEMA = "file_name string, line_no bigint"
_FILE_KEY = ["file_name", "sha256"]


def _classify_lines(files: DataFrame) -> DataFrame:
    """Return each non-blank line with its `outcome` and parsed JSON `members`.

    A `rejected` file is not split or parsed; it produces a single row with `line_no` 0.
    """
    decoded = files.withColumn("text", expr("make_valid_utf8(string(content))"))
    lines = decoded.selectExpr(
        *_FILE_KEY,
        "rejected",
        r"posexplode(IF(rejected, array(text), split(text, '\n'))) AS (line_no, line_text)",
    )
    outcome = (
        when(col("rejected"), "rejected")
        .when(isnull("members"), "malformed")
        .when(is_valid_record(), "loaded")
        .otherwise("excluded")
    )
    return (
        lines.filter(col("rejected") | ~is_blank("line_text"))
        .withColumn("line_no", expr("bigint(IF(rejected, 0, line_no + 1))"))
        .hint("rebalance", *_LINE_KEY)
        .withColumn("members", when(~col("rejected"), json_members("line_text")))
        .withColumn(KEY, col("members")[KEY])
        .select(*_LINE_KEY, "sha256", outcome.alias("outcome"), "line_text", "members")
    )


def _anti_join(df: DataFrame, existing: DataFrame, join_keys: list[str]) -> DataFrame:
    return lookup_join(
        df, existing.select(*join_keys).distinct(), join_keys, "left_anti"
    )


class IngestedListings:
    """The listings and quarantined records accumulated by all loads into one folder."""

    def __init__(self, folder: Location):
        self.spark = folder.spark
        self._listings = ConvertedTable(folder, TENDERS)
        self._quarantine = PartitionedTable(folder / "quarantine", "outcome")
        self._files = PartitionedTable(folder / "files", "status")

    def listings(self) -> DataFrame:
        """Return the loaded listings with all converted columns."""
        return self._listings.read(schema=f"{TENDERS.schema}, {_LINE_SCHEMA}")

    def quarantine(self) -> DataFrame:
        """Return rejected files, malformed lines and lines with no valid key, with raw text."""
        return self._quarantine.read(
            schema=f"{_LINE_SCHEMA}, sha256 string, line_text string"
        )

    def files(self) -> DataFrame:
        """Return each processed file version with its `status`, either 'read' or 'rejected'."""
        return self._files.read(schema="file_name string, sha256 string")

    def outcomes(self) -> DataFrame:
        """Return one row per processed line and one per file that is still rejected."""
        output_cols = (
            *_LINE_KEY,
            "'loaded' AS outcome",
            KEY,
            "title",
            YEAR_LABEL,
            "state",
        )
        quarantined = self.quarantine().select(*_LINE_KEY, "outcome")
        rejected = quarantined.filter("outcome = 'rejected'").distinct()
        return union_all(
            [
                self.listings()
                .filter("file_name IS NOT NULL")
                .selectExpr(*output_cols),
                quarantined.filter("outcome <> 'rejected'"),
                _anti_join(
                    rejected, self.files().filter("status = 'read'"), ["file_name"]
                ),
            ]
        )

    def load(
        self,
        files: DataFrame,
        checksum_lines: DataFrame,
        dictionary: StateDictionary,
        provenance: Mapping[str, object],
    ) -> None:
        """Ingest the files (`file_name`, `content`) that no previous load has read.

        A rejected file is revalidated, but written again only if its content has changed.
        """
        unread = _anti_join(
            files, self.files().filter("status = 'read'"), ["file_name"]
        )
        hashed = unread.select("file_name", sha2("content", 256).alias("sha256"))
        statuses = hashed.join(
            parse_checksum_list(checksum_lines), "file_name", "left"
        ).selectExpr(
            *_FILE_KEY, "IF(sha256 <> expected_sha256, 'rejected', 'read') AS status"
        )
        new_statuses = _anti_join(statuses, self.files(), statuses.columns)
        with temporary_table(self.spark, new_statuses, "verdicts") as new_statuses:
            if new_statuses.isEmpty():
                return
            batch = files.join(new_statuses, "file_name")
            lines = _classify_lines(
                batch.withColumn("rejected", col("status") == "rejected")
            )
            with temporary_table(self.spark, lines, "lines") as lines:
                self._store(lines, dictionary, provenance)
            self._files.append(new_statuses, FileFormat())

    def _store(
        self,
        lines: DataFrame,
        dictionary: StateDictionary,
        provenance: Mapping[str, object],
    ) -> None:
        for table in (self._listings, self._quarantine):
            table.finish_pending()
        field_exprs = (f"members.{name} AS {name}" for name in TENDERS.source_columns)
        valid = lines.filter("outcome = 'loaded'").selectExpr(*_LINE_KEY, *field_exprs)
        valid = _anti_join(valid, self.listings(), ["file_name"])
        listings = convert_rows(
            valid, TENDERS, dictionary, (*TENDERS.columns, *_LINE_KEY, YEAR_LABEL)
        )
        quarantined = lines.filter("outcome <> 'loaded'").drop("members")
        quarantined = _anti_join(
            quarantined, self.quarantine(), [*_FILE_KEY, "outcome"]
        )
        run_concurrently(
            self.spark,
            lambda: self._listings.add_delivery(listings, provenance),
            lambda: self._quarantine.append(quarantined, FileFormat()),
        )


def ingest_export_files(
    spark: SparkSession, source_dir: PathLike, target: PathLike | None = None
) -> DataFrame:
    """Ingest the scrape's export files and return the outcome of each line.

    A line is 'loaded', 'excluded' (invalid key) or 'malformed'. If checksum verification fails,
    the entire file is 'rejected'.
    """
    scrape = Scrape(spark, source_dir)
    store = IngestedListings(output_location(spark, target, "ingested"))
    files = scrape.table("export_files")
    checksum_lines = scrape.table("checksum_lines")
    provenance = {
        "source_url": scrape.folder,
        "source_db": scrape.location("export_files").name,
    }
    store.load(files, checksum_lines, scrape.dictionary, provenance)
    return store.outcomes()
