"""A Parquet table partitioned by label, with atomic partition overwrites and appends.

    <table>/<label_column>=<label>/   live partitions
    <table>/_staging/                 new partitions being written
    <table>/_pending.json             a committed change that is not fully applied yet
    <table>/_changes/                 log of applied changes
    <table>/_superseded/              replaced partitions; see `retention` for when they expire

Writing `_pending.json` is the commit point. If the job stops after that, readers using this
module already see the new partitions, and the next writer finishes moving them. A table
supports only one writer at a time.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, regexp_extract
from pyspark.sql.types import StructType

from bidlake.session import create_report_df
from bidlake.sources.locations import Location
from bidlake.sources.retention import get_owned_partitions
from bidlake.sources.writers import FileFormat, write_partitions

_DATA_FILES = {"pathGlobFilter": "*.parquet"}


def _move_files(source: Location, target: Location) -> None:
    """Move data files to `target` and copy JSON files, overwriting same-named JSON files."""
    for name in source.file_names():
        if name.endswith(".json"):
            (target / name).write_json((source / name).read_json())
        else:
            (source / name).move_to(target / name)


class PartitionedTable:
    """A table partitioned by a low-cardinality string label, such as a year, quarter or day.

    Folders are named after the label column, unless another tool used a different `folder_key`.
    """

    def __init__(
        self, root: Location, label_column: str, folder_key: str | None = None
    ):
        self.spark = root.spark
        self.root = root
        self.label_column = label_column
        self.folder_key = folder_key or label_column
        self._pending = root / "_pending.json"
        self._superseded = root / "_superseded"

    def _alike(self, root: Location) -> PartitionedTable:
        return PartitionedTable(root, self.label_column, self.folder_key)

    def folder(self, label: str) -> Location:
        return self.root / f"{self.folder_key}={label}"

    def folders(self) -> dict[str, Location]:
        """Return the current read location of each partition, sorted by label."""
        return {label: locations[0] for label, locations in self._places().items()}

    def _places(self) -> dict[str, list[Location]]:
        """Map each label to its locations. A label has two only while an append is pending."""
        prefix = f"{self.folder_key}="
        names = [
            name for name in self.root.subfolder_names() if name.startswith(prefix)
        ]
        folders = {name.removeprefix(prefix): [self.root / name] for name in names}
        if change := self._pending.read_json():
            staged = self._alike(self.root / change["staged"]).folders()
            folders = {
                label: folders[label] for label in folders.keys() - set(change["drop"])
            }
            folders |= {
                label: [staged[label]]
                for label in staged.keys() & set(change["install"])
            }
            for label in change.get("extend", ()):
                folders[label].append(staged[label])
        return dict(sorted(folders.items()))

    def labels(self) -> list[str]:
        return list(self.folders())

    def read(
        self,
        labels: Iterable[str] | None = None,
        schema: str | None = None,
        **options: str,
    ) -> DataFrame:
        """Read the given partitions (all by default) without listing or opening any others.

        Without a schema, the file schemas are merged by column name and missing columns are
        filled with null. The label column is always a string, even if its values are numeric.
        """
        paths = self._paths(labels)
        data_schema = (
            StructType.fromDDL(schema) if schema else self._merged_schema(paths)
        )
        full_schema = StructType(list(data_schema)).add(self.label_column, "string")
        if not paths:
            return create_report_df(self.spark, [], full_schema.toDDL())

        def scan(base: str) -> DataFrame:
            reader = self.spark.read.options(**_DATA_FILES, **options)
            if self.folder_key == self.label_column:
                return (
                    reader.schema(full_schema)
                    .option("basePath", base)
                    .parquet(*paths[base])
                )
            # Partition discovery would shadow a data column with the same name as the folder key.
            df = reader.schema(data_schema).parquet(
                *paths[base], recursiveFileLookup=True
            )
            label = regexp_extract("_metadata.file_path", "=([^/]+)/[^/]+$", 1)
            return df.withColumn(self.label_column, label)

        return reduce(DataFrame.unionByName, map(scan, paths))

    def data_files(self, labels: Iterable[str] | None = None) -> DataFrame:
        """List each data file's `label`, `file_name`, `uri` and `size_bytes` without opening it."""
        return self._files(
            [folder for group in self._paths(labels).values() for folder in group]
        )

    def replaced_files(self) -> DataFrame:
        """Like `data_files`, but for superseded partitions that are still retained."""
        return self._files(
            [str(self._superseded / n) for n in self._superseded.subfolder_names()]
        )

    def _files(self, folders: list[str]) -> DataFrame:
        if not folders:
            schema = "label string, file_name string, uri string, size_bytes bigint"
            return create_report_df(self.spark, [], schema)
        reader = self.spark.read.format("binaryFile").options(**_DATA_FILES)
        path_pattern = f"/{self.folder_key}=([^/]+)/([^/]+)$"
        files_df = reader.load(folders, recursiveFileLookup="true").select(
            regexp_extract("path", path_pattern, 1).alias("label"),
            regexp_extract("path", path_pattern, 2).alias("file_name"),
            col("path").alias("uri"),
            col("length").alias("size_bytes"),
        )
        return files_df.filter("label <> ''")

    def _paths(self, labels: Iterable[str] | None) -> dict[str, list[str]]:
        """Return the paths to scan, grouped by their base path for partition discovery."""
        locations = self._places()
        if locations and labels is None and not self._pending.exists():
            return {str(self.root): [str(self.root)]}
        paths = defaultdict(list)
        for label in (
            locations if labels is None else sorted(locations.keys() & set(labels))
        ):
            for location in locations[label]:
                paths[location.uri.rpartition("/")[0]].append(location.uri)
        return paths

    def _merged_schema(self, paths: dict[str, list[str]]) -> StructType:
        if not paths:
            raise FileNotFoundError(
                f"{self.root} has no such partition to take the columns from"
            )
        reader = self.spark.read.options(**_DATA_FILES, recursiveFileLookup="true")
        folders = [folder for group in paths.values() for folder in group]
        return reader.parquet(*folders, mergeSchema=True).schema

    @contextmanager
    def staging(self) -> Iterator[PartitionedTable]:
        """Yield an empty staging table that is invisible to readers until `commit`."""
        self.finish_pending()
        staging_dir = (self.root / "_staging").new_folder("change")
        try:
            yield self._alike(staging_dir / "new")
        finally:
            if not self._pending.read_json():
                staging_dir.remove()

    def write(self, df: DataFrame, file_format: FileFormat) -> None:
        """Write the initial data of a table that does not exist yet."""
        if self.folder_key != self.label_column:
            raise ValueError(
                f"rows cannot be written into folders named '{self.folder_key}='"
            )
        write_partitions(df, self.root, self.label_column, file_format)

    def commit(
        self,
        staged: PartitionedTable,
        install: Iterable[str],
        drop: Iterable[str] = (),
        name: str | None = None,
        extend: Iterable[str] = (),
    ) -> None:
        """Atomically swap in the staged partitions in `install` and remove those in `drop`.

        For labels in `extend`, staged files are appended to the existing partition. `name` is an
        idempotency key that lets `has_applied` detect a replayed change.
        """
        name = name or staged.root.parent.name
        tracker = get_owned_partitions(self.root)
        existing, extend = set(self.labels()), set(extend)
        install, extend, drop = (
            set(install) | extend - existing,
            extend & existing,
            set(drop),
        )
        owned = {
            label
            for label in install | extend | drop
            if tracker.holds(self.folder(label))
        }
        self._pending.write_json(
            {
                "name": name,
                "staged": staged.root.uri.removeprefix(f"{self.root}/"),
                "install": sorted(install),
                "extend": sorted(extend),
                "drop": sorted(drop),
            }
        )
        self.finish_pending()
        for label in owned - extend:
            tracker.note_replaced(self._alike(self._superseded / name).folder(label))
        for label in install | owned & extend:
            tracker.note_written(self.folder(label))

    def append(
        self, df: DataFrame, file_format: FileFormat, name: str | None = None
    ) -> None:
        """Atomically append rows as new files."""
        with self.staging() as staged:
            staged.write(df, file_format)
            self.commit(staged, (), name=name, extend=staged.labels())

    def expire(self, retention: timedelta) -> None:
        """Delete the partitions that this run wrote and replaced at least `retention` ago."""
        get_owned_partitions(self.root).expire(retention)

    def replace(
        self,
        labels: Iterable[str],
        df: DataFrame,
        file_format: FileFormat,
        name: str | None = None,
    ) -> None:
        """Overwrite the given partitions with `df`, dropping any that end up empty."""
        with self.staging() as staged:
            staged.write(df, file_format)
            written_labels = staged.labels()
            self.commit(staged, written_labels, set(labels) - set(written_labels), name)

    def drop(self, labels: Collection[str]) -> None:
        """Drop the given partitions from the table."""
        if labels:
            with self.staging() as staged:
                self.commit(staged, install=(), drop=labels)

    def has_applied(self, name: str) -> bool:
        """Return whether the change was applied. Writer only, as it completes pending moves."""
        self.finish_pending()
        return (self.root / "_changes" / f"{name}.json").exists()

    def finish_pending(self) -> None:
        """Apply the pending change, if any. Safe to rerun after a partial attempt."""
        if not (change := self._pending.read_json()):
            return
        staged = self._alike(self.root / change["staged"])
        incoming_labels = [
            label for label in change["install"] if staged.folder(label).exists()
        ]
        outgoing_folders = [
            self.folder(label) for label in incoming_labels + change["drop"]
        ]
        superseded = self._superseded / change["name"]
        for folder in filter(Location.exists, outgoing_folders):
            superseded.make_folder()
            folder.move_to(superseded / folder.name)
        for label in incoming_labels:
            staged.folder(label).move_to(self.folder(label))
        for label in change.get("extend", ()):
            _move_files(staged.folder(label), self.folder(label))
        (self.root / "_changes").make_folder()
        self._pending.move_to(self.root / "_changes" / f"{change['name']}.json")
