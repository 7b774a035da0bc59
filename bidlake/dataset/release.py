"""Release pipeline: convert, validate, publish the tables that passed, and verify the release.

    <folder>/tree/                    all converted tables
    <folder>/conversion_report.json
    <folder>/quality_report.json
    <folder>/release/                 only the tables that passed validation, and their manifest
    <folder>/release_report.json
    <folder>/candidate/               staging area for the next release
    <folder>/withdrawn/               archived releases and incomplete candidates
    <folder>/progress.json            checkpoint of completed stages and source fingerprints

A restart resumes after the last completed stage. A conversion with failures is retried, and a
changed source triggers a full rebuild.
"""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from bidlake.dataset.convert import ConversionOptions, convert_tree
from bidlake.dataset.manifest import Manifest, describe_tables
from bidlake.dataset.mirror import OK, check_mirror, copy_table
from bidlake.errors import ReleaseError
from bidlake.plans.specs import TABLES
from bidlake.quality.validate import validate_tree
from bidlake.session import map_concurrently, create_report_df
from bidlake.sources.locations import Location, PathLike
from bidlake.sources.provenance import utc_now
from bidlake.sources.scrape import Scrape
from bidlake.sources.scratch import output_location
from bidlake.sources.tree import open_tables, source_url


class _Release:
    def __init__(
        self, folder: Location, source_dir: PathLike, options: ConversionOptions
    ):
        self.spark = folder.spark
        self.source_dir = source_dir
        self.options = options
        self.tree = folder / "tree"
        self.public = folder / "release"
        self.candidate = folder / "candidate"
        self.withdrawn = folder / "withdrawn"
        self.conversion_report = folder / "conversion_report.json"
        self.quality_report = folder / "quality_report.json"
        self.manifest = self.public / "manifest"
        self.release_report = folder / "release_report.json"
        self.progress = folder / "progress.json"

    def run(self) -> list[dict]:
        scrape = Scrape(self.spark, self.source_dir)
        table_names = (*(spec.name for spec in TABLES), "state_names", "state_synonyms")
        fingerprints = {
            name: scrape.stamp(name) for name in filter(scrape.holds, table_names)
        }
        progress = self.progress.read_json() or {"source": fingerprints, "finished": []}
        if progress["source"] != fingerprints:
            self.options = replace(self.options, force=True)
        if self.options.force or not (self.conversion_report.read_json() or {}).get(
            "passed"
        ):
            progress["finished"] = []
        self.progress.write_json(progress)
        stages = (
            self.convert,
            self.validate,
            self.copy,
            self.describe,
            self.publish,
            self.verify,
        )
        for stage in stages[len(progress["finished"]) :]:
            stage()
            progress = {
                "source": fingerprints,
                "finished": [*progress["finished"], stage.__name__],
            }
            self.progress.write_json(progress)
        return self.release_report.read_json()["tables"]

    def convert(self) -> None:
        convert_tree(
            self.spark,
            self.source_dir,
            self.tree,
            None,
            self.options,
            self.conversion_report,
        )

    def validate(self) -> None:
        validate_tree(self.spark, self.source_dir, self.tree, self.quality_report)

    def copy(self) -> None:
        passed_names = {
            name for name, result in self._quality().items() if result["passed"]
        }
        self._withdraw(self.candidate)
        self.candidate.make_folder()
        tables = [
            table for table in open_tables(self.tree) if table.spec.name in passed_names
        ]
        map_concurrently(
            self.spark, lambda table: copy_table(table, self.candidate), tables
        )

    def describe(self) -> None:
        manifest_path = self.candidate / self.manifest.name
        self._withdraw(manifest_path)
        publisher_url = source_url(open_tables(self.tree))
        describe_tables(
            open_tables(self.candidate), manifest_path, self.public, publisher_url
        )

    def publish(self) -> None:
        if self.candidate.exists():
            self._withdraw(self.public)
            self.candidate.move_to(self.public)

    def _withdraw(self, folder: Location) -> None:
        if folder.exists():
            self.withdrawn.make_folder()
            folder.move_to(self.withdrawn / f"{folder.name}-{uuid.uuid4().hex}")

    def verify(self) -> None:
        partition_statuses = check_mirror(self.spark, self.manifest, self.public)
        if mismatches := partition_statuses.filter(col("status") != OK).collect():
            raise ReleaseError(f"the release differs from its manifest: {mismatches}")
        manifest = Manifest.load(self.spark, self.manifest)
        quality = self._quality()
        tables = []
        for table in open_tables(self.tree):
            name = table.spec.name
            result = quality[name]
            released = manifest.totals(name)
            keys = result["checks"].get(
                "primary_key_unique", {"total": 0, "distinct": 0}
            )
            if result["passed"] and released["row_count"] != keys["total"]:
                raise ReleaseError(
                    f"{name}: {released['row_count']} of {keys['total']} rows out"
                )
            tables.append(
                {
                    "table_name": name,
                    "row_count": keys["total"],
                    "partition_count": len(table.labels()),
                    "surplus_rows": keys["total"] - keys["distinct"],
                    "passed": result["passed"],
                    "released_partitions": released["partition_count"],
                    "released_rows": released["row_count"],
                }
            )
        self.release_report.write_json({"as_of": utc_now(), "tables": tables})

    def _quality(self) -> dict[str, dict]:
        return {
            result["table"]: result
            for result in self.quality_report.read_json()["tables"]
        }


def release_dataset(
    spark: SparkSession,
    source_dir: PathLike,
    folder: PathLike | None = None,
    options: ConversionOptions = ConversionOptions(),
) -> DataFrame:
    """Build a release in `folder` and return the converted and published counts per table.

    A table that fails validation, for example on a duplicate key, does not block the others.
    """
    release = _Release(output_location(spark, folder, "build"), source_dir, options)
    return create_report_df(
        spark,
        release.run(),
        "table_name string, row_count bigint, partition_count bigint, surplus_rows bigint,"
        " passed boolean, released_partitions bigint, released_rows bigint",
    )
