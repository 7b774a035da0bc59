"""Convert a raw scrape into a tree of partitioned ZSTD Parquet tables, preserving every row.

Each table is converted in one pass: a single job writes all missing partitions to staging, where
row counts are validated and provenance is added before the commit. Only if that job fails is the
source reread and split by partition, so that one bad partition does not block the others.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from bidlake.dataset.checksums import LIST_NAME, ChecksumValidator, check_folder
from bidlake.dataset.outcomes import (
    FAILED,
    JOB_ERRORS,
    SKIPPED,
    WRITTEN,
    ConversionReport,
    PartitionOutcome,
    TableOutcome,
    error_text,
)
from bidlake.dataset.staleness import is_converted_from, stale_labels
from bidlake.errors import RowCountError
from bidlake.plans.conversion import convert_rows, filter_raw_rows
from bidlake.plans.specs import KEY, PERIOD_LABEL, YEAR_LABEL, TableSpec, select_tables
from bidlake.session import map_concurrently
from bidlake.sources import provenance
from bidlake.sources.locations import Location, PathLike
from bidlake.sources.partitioned import PartitionedTable
from bidlake.sources.scrape import Scrape
from bidlake.sources.scratch import output_location, scratch_folder
from bidlake.sources.tree import (
    ConversionState,
    ConvertedTable,
    PartitionStats,
    collect_partition_stats,
)
from bidlake.sources.writers import DEFAULT_ZSTD_LEVEL, FileFormat

log = logging.getLogger(__name__)

REPORT_NAME = "_conversion_report.json"

_STALE_PARTITIONS_MESSAGE = "the finished partitions come from other source rows; refresh the tree, or use force"


@dataclass(frozen=True)
class ConversionOptions:
    """Options for a conversion run.

    Attributes:
        force: overwrite completed partitions.
        row_limit: maximum rows per table for a trial run; 0 means no limit.
        by_quarter: partition by publication quarter instead of year.
        ordered: sort each file by key and make the output byte-for-byte reproducible.
        checksum_list: a file of 'hash  name' lines used to verify the source before converting.
            Defaults to SHA256SUMS in the source folder, if present.
        verify_checksums: True always verifies and False never does. By default, verification is
            skipped if all tables are already fully converted from the same source files.
        provenance: additional metadata entries for each partition, such as `source_url`.
    """

    zstd_level: int = DEFAULT_ZSTD_LEVEL
    force: bool = False
    row_limit: int = 0
    by_quarter: bool = False
    ordered: bool = False
    checksum_list: PathLike | None = None
    provenance: Mapping[str, str] = field(default_factory=dict)
    verify_checksums: bool | None = None

    @property
    def label_column(self) -> str:
        return PERIOD_LABEL if self.by_quarter else YEAR_LABEL

    @property
    def file_format(self) -> FileFormat:
        return FileFormat(self.zstd_level, KEY if self.ordered else None)


@dataclass(frozen=True)
class TableWrite:
    """A job that applies `convert` to a table's filtered `raw` rows and writes them to the tree."""

    table: ConvertedTable
    raw: DataFrame
    convert: Callable[[DataFrame], DataFrame]
    file_format: FileFormat = FileFormat()
    origin: Mapping[str, object] = field(default_factory=dict)
    source_stamp: str | None = None

    def run(self, source_rows: int, force: bool = False) -> TableOutcome:
        """Write missing or incomplete partitions, or all partitions if `force` is set."""
        table = self.table
        completed = self.table.finished()
        skipped = {} if force else completed
        outcomes = [
            PartitionOutcome(label, SKIPPED, stats.row_count, stats.file_count)
            for label, stats in skipped.items()
        ]
        missing_count = source_rows - sum(outcome.rows for outcome in outcomes)
        pending_df = self._rows_outside(skipped) if skipped else self.raw
        if missing_count < 0 or stale_labels(
            table, skipped, self.raw, self.source_stamp
        ):
            labels_df = convert_rows(
                pending_df, table.spec, columns=[table.label_column]
            ).distinct()
            outcomes += [
                PartitionOutcome(label, FAILED, error=_STALE_PARTITIONS_MESSAGE)
                for (label,) in labels_df.collect()
            ]
            return TableOutcome(
                table.spec.name,
                source_rows,
                sorted(outcomes),
                _STALE_PARTITIONS_MESSAGE,
            )

        table.record(ConversionState("its conversion has not ended"))
        if missing_count:
            outcomes += self._write_all(pending_df, missing_count)
        # Drop leftover partitions from earlier runs, but keep completed ones whose rewrite failed.
        retained_labels = {
            o.label for o in outcomes if o.status != FAILED or o.label in completed
        }
        table.drop(set(table.labels()) - retained_labels)
        outcome = TableOutcome(table.spec.name, source_rows, sorted(outcomes))
        table.record(self._state_after(outcome))
        return outcome

    def _state_after(self, outcome: TableOutcome) -> ConversionState:
        if not outcome.passed:
            return ConversionState(
                f"it holds {outcome.stored_rows} of {outcome.source_rows} rows"
            )
        if limit := self.origin.get(provenance.ROW_LIMIT):
            return ConversionState(f"it is the output of a trial with {limit} rows")
        return ConversionState(None, self.source_stamp, self.origin.get("source_url"))

    def _rows_outside(self, labels: Iterable[str]) -> DataFrame:
        column = self.table.label_column
        return filter_raw_rows(
            self.raw, self.table.spec, column, ~col(column).isin(list(labels))
        )

    def _write_all(self, df: DataFrame, row_count: int) -> list[PartitionOutcome]:
        try:
            return self._write(df, row_count)
        except JOB_ERRORS as error:
            log.warning(
                "%s: trying labels apart after %s", self.table.root, error_text(error)
            )
        # If an empty write also fails, this is a storage error and the whole table fails.
        self._write(df.limit(0), 0)
        scratch_dir = scratch_folder(self.table.spark, "by-label")
        try:
            return self._write_apart(df, row_count, scratch_dir)
        finally:
            scratch_dir.remove()

    def _write_apart(
        self, df: DataFrame, row_count: int, scratch_dir: Location
    ) -> list[PartitionOutcome]:
        """Copy raw rows to a partitioned scratch table, then convert each partition separately."""
        spec = self.table.spec
        label_col = self.table.label_column
        raw_table = PartitionedTable(scratch_dir / "raw", label_col)
        raw_struct = struct("*").alias("raw")
        labelled_df = convert_rows(
            df.select("*", raw_struct), spec, columns=("raw.*", label_col)
        )
        raw_table.write(labelled_df, FileFormat(zstd_level=1))
        counts = {
            label: stats.row_count
            for label, stats in collect_partition_stats(raw_table).items()
        }
        if sum(counts.values()) != row_count:
            return [
                PartitionOutcome(label, FAILED, error=_STALE_PARTITIONS_MESSAGE)
                for label in counts
            ]
        outcomes = []
        for label, count in counts.items():
            try:
                outcomes += self._write(
                    raw_table.read([label], spec.source_schema).drop(label_col), count
                )
            except JOB_ERRORS as error:
                outcomes.append(
                    PartitionOutcome(label, FAILED, error=error_text(error))
                )
        return outcomes

    def _write(self, df: DataFrame, row_count: int) -> list[PartitionOutcome]:
        with self.table.staging() as staged:
            converted_df = self.convert(df)
            partitions = self.table.stage(
                staged, converted_df, self.file_format, lambda _: self.origin
            )
            if (
                written := sum(stats.row_count for stats in partitions.values())
            ) != row_count:
                raise RowCountError(f"expected {row_count} rows but wrote {written}")
            outcomes = [
                self._outcome(label, stats) for label, stats in partitions.items()
            ]
            self.table.commit(
                staged, [o.label for o in outcomes if o.status == WRITTEN]
            )
        return outcomes

    def _outcome(self, label: str, stats: PartitionStats) -> PartitionOutcome:
        folder = self.table.folder(label)
        if folder.exists() and not folder.is_folder():
            return PartitionOutcome(
                label, FAILED, error=f"{folder} exists and is not a folder"
            )
        return PartitionOutcome(label, WRITTEN, stats.row_count, stats.file_count)


def plan_write(
    scrape: Scrape,
    table: ConvertedTable,
    options: ConversionOptions,
    validator: ChecksumValidator | None,
) -> TableWrite:
    """Build the write job that converts one table from the scrape into the tree."""
    spec = table.spec
    source_file = scrape.location(spec.name).name
    metadata = {
        "source_url": str(scrape.folder),
        "source_db": source_file,
        **options.provenance,
    }
    if validator and (source_hash := validator.confirmed_hash(source_file)):
        metadata["source_db_sha256"] = source_hash
    raw_df = scrape.for_parsing(spec.name)
    if options.row_limit:
        raw_df = scrape.kept(spec.name).limit(options.row_limit)
        metadata[provenance.ROW_LIMIT] = options.row_limit
    columns = (*spec.columns, table.label_column)
    convert = partial(
        convert_rows, spec=spec, dictionary=scrape.dictionary, columns=columns
    )
    return TableWrite(
        table, raw_df, convert, options.file_format, metadata, scrape.stamp(spec.name)
    )


def check_source(
    scrape: Scrape, tables: Iterable[ConvertedTable], options: ConversionOptions
) -> ChecksumValidator | None:
    """Verify source checksums according to `options`, raising `ChecksumError` on a mismatch."""

    def is_complete(table: ConvertedTable) -> bool:
        name = table.spec.name
        return scrape.holds(name) and is_converted_from(table, scrape.stamp(name))

    checksum_file = Location.of(
        scrape.spark, options.checksum_list or scrape.folder / LIST_NAME
    )
    should_verify = options.verify_checksums
    if should_verify is None and (options.checksum_list or checksum_file.exists()):
        should_verify = options.force or not all(map(is_complete, tables))
    if not should_verify:
        return None
    validator = ChecksumValidator.over(
        check_folder(scrape.spark, checksum_file, scrape.folder)
    )
    validator.require_passed()
    return validator


def _validate_request(
    tree: Location, specs: Iterable[TableSpec], options: ConversionOptions
) -> None:
    """Fail fast on invalid options or conflicts with existing data, before anything is written."""
    provenance.validate_entry_names(options.provenance)
    if options.row_limit < 0:
        raise ValueError("the row limit cannot be negative")
    for spec in specs:
        if options.by_quarter and spec.published_column is None:
            raise ValueError(
                f"{spec.name} has only a year and cannot be partitioned by quarter"
            )
        existing = ConvertedTable.open(tree, spec)
        if existing.folder_key != options.label_column and existing.labels():
            raise ValueError(
                f"{existing.root} is already partitioned by {existing.folder_key}"
            )
        if options.row_limit and existing.finished():
            raise ValueError(
                f"a trial run would replace the full conversion in {existing.root}"
            )


def convert_tree(
    spark: SparkSession,
    source_dir: PathLike,
    target: PathLike | None,
    tables: Iterable[str] | None = None,
    options: ConversionOptions = ConversionOptions(),
    report_path: PathLike | None = None,
) -> ConversionReport:
    """Convert the given tables (default: all) into `target`, resuming any interrupted run.

    Failures are recorded and do not stop other partitions or tables. The report is also written
    as JSON, by default into the tree. Without a target, the tree is written to scratch space.
    """
    scrape = Scrape(spark, source_dir)
    tree = output_location(spark, target, "tree")
    specs = select_tables(tables)
    _validate_request(tree, specs, options)
    targets = [ConvertedTable(tree, spec, options.label_column) for spec in specs]
    validator = check_source(scrape, targets, options)

    def convert_table(table: ConvertedTable) -> TableOutcome:
        try:
            write_job = plan_write(scrape, table, options, validator)
            source_df = (
                write_job.raw if options.row_limit else scrape.kept(table.spec.name)
            )
            return write_job.run(source_df.count(), options.force)
        except JOB_ERRORS as error:
            return TableOutcome(table.spec.name, error=error_text(error))

    tree.make_folder()
    report = ConversionReport(
        tree, map_concurrently(spark, convert_table, targets), validator is not None
    )
    Location.of(spark, report_path or tree / REPORT_NAME).write_json(report.document())
    return report


def build_tree(
    spark: SparkSession,
    source_dir: PathLike,
    target: PathLike | None = None,
    tables: Iterable[str] | None = None,
    options: ConversionOptions = ConversionOptions(),
) -> Location:
    """Convert the scrape and return the tree's location, raising unless every row was written."""
    report = convert_tree(spark, source_dir, target, tables, options)
    report.require_passed()
    return report.tree


def build_table(
    spark: SparkSession,
    source_dir: PathLike,
    spec: TableSpec,
    target: PathLike | None = None,
    zstd_level: int = DEFAULT_ZSTD_LEVEL,
) -> ConvertedTable:
    """Run `build_tree` for a single table and return the converted table."""
    options = ConversionOptions(zstd_level=zstd_level)
    return ConvertedTable(
        build_tree(spark, source_dir, target, [spec.name], options), spec
    )
