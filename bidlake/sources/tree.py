"""The converted dataset: `<tree>/<table>/year_label=<label>/`, with provenance per partition.

A downloaded tree may instead use the published layout, `<table>/year=<label>/data.parquet`, with
provenance in each file's footer. That layout is read in place, but new rows cannot be added.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, min_by

from bidlake.errors import IncompleteTreeError, RowCountError
from bidlake.functions.times import labels_of_years
from bidlake.plans.specs import PERIOD_LABEL, TABLES, YEAR_LABEL, TableSpec
from bidlake.session import map_concurrently
from bidlake.sources import provenance
from bidlake.sources.files import with_footers
from bidlake.sources.locations import Location
from bidlake.sources.partitioned import PartitionedTable
from bidlake.sources.writers import DEFAULT_ZSTD_LEVEL, FileFormat

PUBLISHED_FOLDER_KEY = "year"


@dataclass(frozen=True)
class ConversionState:
    """Outcome and source of a table's last conversion. `problem` explains any missing rows."""

    problem: str | None = None
    source_stamp: str | None = None
    source_url: str | None = None


@dataclass(frozen=True)
class PartitionStats:
    """Statistics computed from a partition's data files."""

    row_count: int
    file_count: int
    scraped_at_min: str | None
    scraped_at_max: str | None


def collect_partition_stats(
    table: PartitionedTable, **read_options: str
) -> dict[str, PartitionStats]:
    """Compute per-partition statistics from the stored data, reading only `scraped_at`."""
    if not table.labels():
        return {}
    df = table.read(schema="scraped_at string", **read_options)
    stats_df = df.groupBy(table.label_column).agg(
        F.count("*"),
        expr("count_if(_metadata.row_index = 0)"),
        F.min("scraped_at"),
        F.max("scraped_at"),
    )
    return {label: PartitionStats(*values) for label, *values in stats_df.collect()}


class ConvertedTable(PartitionedTable):
    """A table in the converted dataset."""

    def __init__(
        self,
        tree: Location,
        spec: TableSpec,
        label_column: str = YEAR_LABEL,
        folder_key: str | None = None,
    ):
        super().__init__(tree / spec.name, label_column, folder_key)
        self.spec = spec
        self._state = self.root / "_conversion.json"

    @classmethod
    def open(cls, tree: Location, spec: TableSpec) -> ConvertedTable:
        """Open the table, detecting whether it uses the yearly, quarterly or published layout."""
        layouts = (PERIOD_LABEL, None), (YEAR_LABEL, PUBLISHED_FOLDER_KEY)
        tables = (cls(tree, spec, *layout) for layout in layouts)
        return next((table for table in tables if table.labels()), cls(tree, spec))

    @property
    def is_published(self) -> bool:
        return self.folder_key == PUBLISHED_FOLDER_KEY

    def _places(self) -> dict[str, list[Location]]:
        """Skip published partition folders without data files, which a download may contain."""
        return {
            label: paths
            for label, paths in super()._places().items()
            if not self.is_published
            or any(n.endswith(".parquet") for n in paths[0].file_names())
        }

    def state(self) -> ConversionState | None:
        """Return the conversion state, or None if the table was copied or downloaded instead."""
        if not self._state.exists():
            return None
        return ConversionState(
            **self._state.read_json() or {"problem": "its conversion stopped"}
        )

    def record(self, state: ConversionState) -> None:
        self._state.write_json(asdict(state))

    def exists(self) -> bool:
        """Return whether the table has partitions or a recorded conversion state."""
        return self._state.exists() or bool(self.labels())

    def require_complete(self) -> None:
        """Raise if the table is incomplete. Copied trial output is detected from its provenance."""
        if (state := self.state()) and state.problem:
            raise IncompleteTreeError(f"{self.root} is incomplete: {state.problem}")
        sidecars = (
            () if state else map(provenance.read_provenance, self.folders().values())
        )
        if any(provenance.ROW_LIMIT in entries for entries in sidecars):
            raise IncompleteTreeError(
                f"{self.root} is incomplete: it holds output of a trial"
            )

    def labels_of_years(
        self, start_year: int | None, end_year: int | None
    ) -> list[str] | None:
        """Return the labels that may contain these years, or None (all) if no bound is given."""
        if start_year is None and end_year is None:
            return None
        years = labels_of_years(start_year, end_year)
        return [label for label in self.labels() if label.partition("-q")[0] in years]

    def read_declared(self, labels: Iterable[str] | None = None) -> DataFrame:
        """Read with the declared schema, avoiding the cost of merging every file's schema."""
        return self.read(labels, self.spec.schema)

    def read_all_columns(self, labels: Iterable[str] | None = None) -> DataFrame:
        """Read all stored columns, including ones added later. Use the declared schema if empty."""
        existing = set(self.labels())
        selected = existing if labels is None else existing.intersection(labels)
        if not selected:
            return self.read_declared(selected)
        return self.read(None if selected == existing else selected)

    def provenance(self) -> dict[str, dict[str, str]]:
        """Return provenance by label. The published layout falls back to the first file footer."""
        folders, footers = self.folders(), {}
        sidecars = map_concurrently(
            self.spark, provenance.read_provenance, folders.values()
        )
        if self.is_published:
            files = with_footers(self.data_files().filter("size_bytes > 0")).groupBy(
                "label"
            )
            footers = dict(files.agg(min_by("entries", "file_name")).collect())
        return {
            label: meta or footers.get(label, {})
            for label, meta in zip(folders, sidecars)
        }

    def copy_provenance(self, labels: Iterable[str], target: PartitionedTable) -> None:
        """Copy provenance entries unchanged to the matching partitions of `target`."""
        stored = self.provenance()
        map_concurrently(
            self.spark,
            lambda label: provenance.write_provenance(
                target.folder(label), stored[label]
            ),
            filter(stored.get, labels),
        )

    def finished(self) -> dict[str, PartitionStats]:
        """Return stats for partitions completed by a full conversion, based only on stored files.

        A partition is complete if all files are readable and the row count matches its provenance.
        """
        self.finish_pending()
        expected = {
            label: entries["row_count"]
            for label, entries in self.provenance().items()
            if "row_count" in entries and provenance.ROW_LIMIT not in entries
        }
        if not expected:
            return {}
        num_files = dict(self.data_files().groupBy("label").count().collect())
        return {
            label: stats
            for label, stats in collect_partition_stats(
                self, ignoreCorruptFiles="true"
            ).items()
            if expected.get(label) == str(stats.row_count)
            and num_files[label] == stats.file_count
        }

    def stage(
        self,
        staged: PartitionedTable,
        df: DataFrame,
        file_format: FileFormat,
        get_source_entries: Callable[[str], Mapping[str, object]],
    ) -> dict[str, PartitionStats]:
        """Write `df` to `staged` with provenance, calling `get_source_entries` for each label."""
        staged.write(df, file_format)
        stats_by_label = collect_partition_stats(staged)
        run_entries = provenance.build_run_entries(self.spark, file_format.zstd_level)

        def write_partition_provenance(label: str) -> None:
            stats = stats_by_label[label]
            entries = {
                **dict.fromkeys(provenance.ENTRY_NAMES, provenance.UNKNOWN),
                **get_source_entries(label),
                **run_entries,
                "source_table": self.spec.name,
                "year_partition": label,
                "row_count": stats.row_count,
                "scraped_at_min": stats.scraped_at_min,
                "scraped_at_max": stats.scraped_at_max,
            }
            provenance.write_provenance(staged.folder(label), entries)

        map_concurrently(self.spark, write_partition_provenance, stats_by_label)
        return stats_by_label

    def add_delivery(
        self,
        df: DataFrame,
        source_entries: Mapping[str, object],
        name: str | None = None,
    ) -> None:
        """Append converted rows, merging their provenance into that of each existing partition."""
        with self.staging() as staged:
            stats_by_label = self.stage(
                staged, df, FileFormat(), lambda _: source_entries
            )
            for label in stats_by_label:
                if existing := provenance.read_provenance(self.folder(label)):
                    incoming = provenance.read_provenance(staged.folder(label))
                    merged = provenance.merge_entries(existing, incoming)
                    provenance.write_provenance(staged.folder(label), merged)
            self.commit(staged, (), name=name, extend=stats_by_label)

    def rewrite(self, row_deltas: Mapping[str, int], df: DataFrame) -> None:
        """Overwrite partitions with `df`, preserving the table's source metadata and ZSTD level.

        `row_deltas` maps each label to its expected change in row count. If the staged counts
        do not match, nothing is replaced. Partitions that end up empty are dropped.
        """
        if not row_deltas:
            return
        stored = self.provenance()
        defaults = next(filter(None, stored.values()), {})
        file_format = FileFormat(int(defaults.get("zstd_level") or DEFAULT_ZSTD_LEVEL))
        counts = dict(
            self.read_declared(row_deltas).groupBy(self.label_column).count().collect()
        )
        expected = {
            label: counts.get(label, 0) + delta for label, delta in row_deltas.items()
        }
        with self.staging() as staged:
            new_stats = self.stage(
                staged, df, file_format, lambda key: stored.get(key) or defaults
            )
            written = {label: stats.row_count for label, stats in new_stats.items()}
            if written != {label: count for label, count in expected.items() if count}:
                raise RowCountError(
                    f"{self.root}: expected rows {expected} but wrote {written}"
                )
            self.commit(staged, written, expected.keys() - written.keys())


def open_tables(
    tree: Location, specs: Iterable[TableSpec] = TABLES
) -> list[ConvertedTable]:
    """Open a tree's tables, including those without partitions. The tree itself must exist."""
    if not tree.is_folder():
        raise FileNotFoundError(
            f"there is no converted tree at {tree}; convert the source first"
        )
    return [ConvertedTable.open(tree, spec) for spec in specs]


def open_existing_tables(
    tree: Location, specs: Iterable[TableSpec] = TABLES
) -> list[ConvertedTable]:
    """Open the tables that exist in the tree. Raise `FileNotFoundError` if there are none."""
    if tables := [table for table in open_tables(tree, specs) if table.exists()]:
        return tables
    raise FileNotFoundError(
        f"{tree} has no data file of {', '.join(spec.name for spec in specs)} in a known layout,"
        f" such as <table>/{YEAR_LABEL}=<label>/ or <table>/{PUBLISHED_FOLDER_KEY}=<label>/"
    )


def source_url(tables: Iterable[ConvertedTable]) -> str | None:
    """Return the first source URL found in the tables' conversion state or provenance."""
    for table in tables:
        if (state := table.state()) and state.source_url:
            return state.source_url
        for entries in table.provenance().values():
            if url := entries.get("source_url"):
                return url
    return None


def list_tree_files(tables: Iterable[ConvertedTable]) -> DataFrame:
    """List each data file's `table_name`, `year_label`, tree-relative `path`, `uri` and size."""
    listings = (
        table.data_files().selectExpr(
            f"'{table.spec.name}' AS table_name",
            "label AS year_label",
            f"concat('{table.spec.name}/{table.folder_key}=', label, '/', file_name) AS path",
            "uri",
            "size_bytes",
        )
        for table in tables
    )
    return reduce(DataFrame.unionByName, listings)
