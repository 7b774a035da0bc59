"""Verify downloaded source files against the publisher's SHA-256 checksums."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    get,
    lit,
    max_by,
    regexp_replace,
    sha2,
    when,
)

from bidlake.errors import ChecksumError
from bidlake.functions.hashing import set_hash
from bidlake.sources.files import with_hashes
from bidlake.sources.locations import Location, PathLike
from bidlake.sources.scrape import Scrape
from bidlake.sources.scratch import materialize

log = logging.getLogger(__name__)

LIST_NAME = "SHA256SUMS"
MAX_NAMES_IN_MESSAGE = 5


def parse_checksum_list(lines_df: DataFrame) -> DataFrame:
    """Parse 'hash  name' lines into `file_name` and `expected_sha256`; keep the last per file."""
    tokens_df = lines_df.selectExpr(
        "line_no", r"regexp_extract_all(line_text, r'\S+', 0) AS words"
    )
    by_file = tokens_df.filter("size(words) >= 2").groupBy(
        get("words", 1).alias("file_name")
    )
    return by_file.agg(max_by(get("words", 0), "line_no").alias("expected_sha256"))


def _with_status(df: DataFrame) -> DataFrame:
    status_expr = """
        CASE WHEN actual_sha256 IS NULL THEN 'missing'
             WHEN actual_sha256 = expected_sha256 THEN 'ok'
             ELSE 'mismatch' END AS status
    """
    return df.selectExpr(
        "file_name", "expected_sha256", "actual_sha256", "size_bytes", status_expr
    )


def check_contents(lines_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return each listed file's checksum status, using the contents in `files_df`.

    Contents are hashed before the join to avoid shuffling them.
    """
    hashes_df = files_df.selectExpr(
        "file_name",
        "sha2(content, 256) AS actual_sha256",
        "bigint(length(content)) AS size_bytes",
    )
    return _with_status(
        parse_checksum_list(lines_df).join(hashes_df, "file_name", "left")
    )


def check_folder(
    spark: SparkSession, checksum_list: PathLike, folder: PathLike
) -> DataFrame:
    """Return the checksum status of each listed file in `folder`. Supports files of any size."""
    lines_df = spark.read.text(str(checksum_list)).selectExpr(
        "struct(_metadata.file_block_start, monotonically_increasing_id()) AS line_no",
        "value AS line_text",
    )
    uri = concat(lit(f"{Location.of(spark, folder)}/"), "file_name")
    hashes_df = with_hashes(parse_checksum_list(lines_df).withColumn("uri", uri))
    return _with_status(hashes_df.withColumnRenamed("sha256", "actual_sha256"))


@dataclass(frozen=True)
class ChecksumValidator:
    """Checksum results for all listed files. Missing files only warn; mismatches fail the check."""

    verdicts: DataFrame
    mismatches: int

    @classmethod
    def over(cls, results_df: DataFrame) -> ChecksumValidator:
        results_df = materialize(results_df, "checksums")
        status_counts = dict(results_df.groupBy("status").count().collect())
        validator = cls(results_df, status_counts.get("mismatch", 0))
        if missing := status_counts.get("missing"):
            log.warning(
                "%d listed files are missing, such as %s",
                missing,
                validator._some("missing"),
            )
        return validator

    @property
    def passed(self) -> bool:
        return not self.mismatches

    def require_passed(self) -> None:
        if not self.passed:
            template = "{file_name} (listed {expected_sha256}, found {actual_sha256})"
            examples = self._some("mismatch", template)
            raise ChecksumError(
                f"{self.mismatches} files differ from the list, such as {examples}"
            )

    def confirmed_hash(self, name: str) -> str | None:
        """Return a verified file's SHA-256, or a combined hash of a folder's verified files."""
        path = regexp_replace("file_name", r"^\./", "")
        verified_df = self.verdicts.filter("status = 'ok'")
        verified_df = verified_df.filter((path == name) | path.startswith(f"{name}/"))
        combined_hash = sha2(set_hash("file_name", "actual_sha256"), 256)
        digest = when(count("*") > 1, combined_hash).otherwise(F.max("actual_sha256"))
        return verified_df.agg(digest).first()[0]

    def _some(self, status: str, template: str = "{file_name}") -> str:
        df = self.verdicts.filter(col("status") == status).sort("file_name")
        return ", ".join(
            template.format(**row.asDict()) for row in df.take(MAX_NAMES_IN_MESSAGE)
        )


def verify_source_checksums(spark: SparkSession, source_dir: PathLike) -> DataFrame:
    """Return each listed export file's hashes and status, and whether conversion can proceed."""
    scrape = Scrape(spark, source_dir)
    results_df = check_contents(
        scrape.table("checksum_lines"), scrape.table("export_files")
    )
    validator = ChecksumValidator.over(results_df)
    return validator.verdicts.withColumn("gate_passed", lit(validator.passed))
