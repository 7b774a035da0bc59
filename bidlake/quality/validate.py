"""Validate a converted tree against its source and write the quality report.

A table passes if its rows match the source, it has no duplicate keys, and the flattened values in
a sample of its pages match the stored JSON. The fraction of rows with a state is informational
only, because many buyers do not belong to a state.
"""

from __future__ import annotations

import random
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit, xxhash64

from bidlake.dataset.convert import build_tree
from bidlake.dataset.outcomes import JOB_ERRORS, error_text
from bidlake.dataset.staleness import stale_labels
from bidlake.operators.sampling import bottom_k_sample
from bidlake.plans.specs import KEY, TableSpec, select_tables
from bidlake.quality.round_trip import MAX_EXAMPLES, with_bad_columns
from bidlake.session import map_concurrently, create_report_df, run_concurrently
from bidlake.sources.locations import Location, PathLike
from bidlake.sources.provenance import utc_now
from bidlake.sources.scrape import Scrape
from bidlake.sources.tree import ConvertedTable, open_tables, source_url

REPORT_NAME = "_quality_report.json"
SAMPLE_SIZE = 100


@dataclass(frozen=True)
class SampleCheck:
    sample_size: int = 0
    clean_rows: int = 0
    total_mismatches: int = 0
    examples: list[dict] = field(default_factory=list)


@dataclass(frozen=True)
class TableCheck:
    """Validation results for one table.

    `error` is set if the table could not be checked. `sample` is set only for detail tables.
    """

    table_name: str
    source_rows: int = 0
    parquet_rows: int = 0
    distinct_keys: int = 0
    state_rows: int = 0
    sample: SampleCheck | None = None
    stale_labels: list[str] = field(default_factory=list)
    error: str | None = None

    @property
    def state_fraction(self) -> float:
        return (
            round(self.state_rows / self.parquet_rows, 4) if self.parquet_rows else 0.0
        )

    @property
    def checks(self) -> dict[str, dict]:
        if self.error:
            return {}
        row_count = self.parquet_rows
        checks = {
            "row_count": {
                "source_rows": self.source_rows,
                "parquet_rows": row_count,
                "passed": self.source_rows == row_count > 0,
            },
            "source_match": {
                "stale_labels": self.stale_labels,
                "passed": not self.stale_labels,
            },
            "primary_key_unique": {
                "distinct": self.distinct_keys,
                "total": row_count,
                "passed": self.distinct_keys == row_count,
            },
            "state_population": {
                "non_null": self.state_rows,
                "total": row_count,
                "fraction": self.state_fraction,
            },
        }
        if self.sample:
            passed = self.sample.total_mismatches == 0
            checks["json_round_trip"] = {**asdict(self.sample), "passed": passed}
        return checks

    @property
    def passed(self) -> bool:
        is_complete = self.source_rows == self.parquet_rows == self.distinct_keys > 0
        mismatches = self.sample.total_mismatches if self.sample else 0
        return is_complete and not self.stale_labels and not mismatches


@dataclass(frozen=True)
class QualityReport:
    source_url: str
    tree: Location
    sample_size: int
    seed: int
    tables: list[TableCheck]

    @property
    def passed(self) -> bool:
        return all(table.passed for table in self.tables)

    def document(self) -> dict:
        return {
            "as_of": utc_now(),
            "source_url": self.source_url,
            "parquet_root": str(self.tree),
            "sample_size": self.sample_size,
            "sample_seed": self.seed,
            "overall_passed": self.passed,
            "tables": [
                {
                    "table": t.table_name,
                    "passed": t.passed,
                    "error": t.error,
                    "checks": t.checks,
                }
                for t in self.tables
            ],
        }

    def summary(self) -> DataFrame:
        """Return a flat summary with one row per table."""
        rows = (
            {
                **vars(table),
                **(vars(table.sample) if table.sample else {}),
                "state_fraction": table.state_fraction,
                "passed": table.passed,
                "overall_passed": self.passed,
            }
            for table in self.tables
        )
        return create_report_df(
            self.tree.spark,
            rows,
            "table_name string, source_rows bigint, parquet_rows bigint, distinct_keys bigint,"
            " state_rows bigint, state_fraction double, sample_size bigint, clean_rows bigint,"
            " total_mismatches bigint, passed boolean, overall_passed boolean",
        )


def _check_sample(df: DataFrame, spec: TableSpec, size: int, seed: int) -> SampleCheck:
    checked_df = with_bad_columns(
        bottom_k_sample(df, xxhash64(lit(seed), KEY), size, KEY), spec
    )
    example_expr = f"IF(size(bad_columns) > 0, struct({KEY}, bad_columns), NULL)"
    stats_df = checked_df.selectExpr(
        "count(*) AS sample_size",
        "count_if(size(bad_columns) = 0) AS clean_rows",
        "coalesce(sum(size(bad_columns)), 0) AS total_mismatches",
        f"slice(sort_array(collect_list({example_expr})), 1, {MAX_EXAMPLES}) AS examples",
    )
    return SampleCheck(**stats_df.first().asDict(recursive=True))


def _check_table(
    scrape: Scrape, table: ConvertedTable, sample_size: int, seed: int
) -> TableCheck:
    spec = table.spec
    source_df = scrape.kept(table.spec.name)
    if not table.labels():
        sample_check = SampleCheck() if spec.fields else None
        error = f"{table.root} holds no partition"
        return TableCheck(
            spec.name, source_df.count(), sample=sample_check, error=error
        )
    parquet_df = table.read_declared()
    source_count, parquet_counts, sample_check, stale_partitions = run_concurrently(
        table.spark,
        source_df.count,
        parquet_df.agg(count("*"), count_distinct(KEY), count("state")).first,
        lambda: (
            _check_sample(parquet_df, spec, sample_size, seed) if spec.fields else None
        ),
        lambda: stale_labels(table, table.labels(), source_df, scrape.stamp(spec.name)),
    )
    return TableCheck(
        spec.name, source_count, *parquet_counts, sample_check, stale_partitions
    )


def validate_tree(
    spark: SparkSession,
    source_dir: PathLike,
    tree: PathLike,
    report_path: PathLike | None = None,
    tables: Iterable[str] | None = None,
    sample_size: int = SAMPLE_SIZE,
    seed: int | None = None,
) -> QualityReport:
    """Validate all or the named tables and write a JSON report, by default in the tree's root.

    Each run draws a new sample. Pass the `seed` from an earlier report to reproduce its sample.
    """
    specs = select_tables(tables)
    scrape = Scrape(spark, source_dir)
    tree = Location.of(spark, tree)
    seed = random.randrange(2**31) if seed is None else seed

    def validate_table(table: ConvertedTable) -> TableCheck:
        try:
            return _check_table(scrape, table, sample_size, seed)
        except JOB_ERRORS as error:
            return TableCheck(table.spec.name, error=error_text(error))

    stored_tables = open_tables(tree, specs)
    url = source_url(stored_tables) or str(scrape.folder)
    report = QualityReport(
        url,
        tree,
        sample_size,
        seed,
        map_concurrently(spark, validate_table, stored_tables),
    )
    Location.of(spark, report_path or tree / REPORT_NAME).write_json(report.document())
    return report


def validate_dataset(spark: SparkSession, source_dir: PathLike) -> DataFrame:
    """Convert the scrape, validate the output files, and return one result row per table."""
    return validate_tree(spark, source_dir, build_tree(spark, source_dir)).summary()
