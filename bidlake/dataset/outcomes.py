"""Conversion results at the partition, table and tree level."""

from __future__ import annotations

from dataclasses import asdict, dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from bidlake.errors import ConversionError, RowCountError
from bidlake.sources import provenance
from bidlake.sources.locations import Location

WRITTEN = "written"
SKIPPED = "skipped"
FAILED = "failed"

# Raised by failed Spark jobs or file operations. These are recorded; any other exception is a bug.
JOB_ERRORS = (Py4JJavaError, PySparkException, OSError, RowCountError)


def error_text(error: Exception) -> str:
    """Return the error's type and message without the Java stack trace that Spark appends."""
    message = str(error).partition("\n\tat ")[0].strip()
    return f"{type(error).__name__}: {message}"


@dataclass(frozen=True, order=True)
class PartitionOutcome:
    label: str
    status: str
    rows: int = 0
    files: int = 0
    error: str | None = None


@dataclass(frozen=True)
class TableOutcome:
    """A table's conversion result. `error` holds a table-level failure, e.g. a missing source."""

    name: str
    source_rows: int = 0
    partitions: list[PartitionOutcome] = field(default_factory=list)
    error: str | None = None

    def having(self, status: str) -> list[PartitionOutcome]:
        return [
            partition for partition in self.partitions if partition.status == status
        ]

    @property
    def stored_rows(self) -> int:
        """Total row count of the partitions that this run wrote or skipped as already complete."""
        return sum(partition.rows for partition in self.partitions)

    @property
    def failures(self) -> list[dict]:
        errors = {partition.label: partition.error for partition in self.having(FAILED)}
        if self.error:
            errors[None] = self.error
        return [
            {"table": self.name, "label": label, "error": msg}
            for label, msg in errors.items()
        ]

    @property
    def passed(self) -> bool:
        return not self.failures and self.stored_rows == self.source_rows

    def figures(self) -> dict:
        return {
            "table_name": self.name,
            "source_rows": self.source_rows,
            "rows_written": self.stored_rows,
            "partitions_written": len(self.having(WRITTEN)),
            "partitions_skipped": len(self.having(SKIPPED)),
            "partitions_failed": len(self.having(FAILED)),
            "files_written": sum(partition.files for partition in self.having(WRITTEN)),
        }


@dataclass(frozen=True)
class ConversionReport:
    tree: Location
    tables: list[TableOutcome]
    source_verified: bool = False

    @property
    def passed(self) -> bool:
        return all(table.passed for table in self.tables)

    def require_passed(self) -> None:
        for table in self.tables:
            if not table.passed:
                raise ConversionError(
                    f"{table.name}: {table.source_rows} rows in, {table.stored_rows} stored, "
                    f"failures: {table.failures}"
                )

    def document(self) -> dict:
        return {
            "as_of": provenance.utc_now(),
            "script_sha": provenance.script_sha(),
            "parquet_root": str(self.tree),
            "source_verified": self.source_verified,
            "passed": self.passed,
            "tables": [
                {
                    **table.figures(),
                    "partitions": [asdict(part) for part in table.partitions],
                }
                for table in self.tables
            ],
            "failures": [
                failure for table in self.tables for failure in table.failures
            ],
        }
