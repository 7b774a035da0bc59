"""Build the dataset from a downloaded source and record its provenance in every output."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from bidlake.dataset.convert import ConversionOptions, convert_tree
from bidlake.dataset.manifest import Manifest, write_manifest
from bidlake.quality.validate import validate_tree
from bidlake.session import create_report_df, run_concurrently
from bidlake.sources.locations import PathLike
from bidlake.sources.scratch import output_location
from bidlake.sources.tree import ConvertedTable, open_tables


def _source_hash(table: ConvertedTable) -> str | None:
    return max(
        (entry["source_db_sha256"] for entry in table.provenance().values()),
        default=None,
    )


def build_with_provenance(
    spark: SparkSession,
    source_dir: PathLike,
    source_url: str,
    folder: PathLike | None = None,
    options: ConversionOptions = ConversionOptions(),
) -> DataFrame:
    """Write `tree`, `quality_report.json` and `manifest` into `folder`, and say what they record.

    A SHA256SUMS in the download is checked first. A file that differs from it raises
    `ChecksumError` before anything is written. A table that fails validation is still stored.
    """
    folder = output_location(spark, folder, "build")
    tree, quality, manifest = (
        folder / n for n in ("tree", "quality_report.json", "manifest")
    )
    options = replace(
        options, provenance={**options.provenance, "source_url": source_url}
    )
    conversion = convert_tree(spark, source_dir, tree, options=options)
    conversion.require_passed()
    validation, _ = run_concurrently(
        spark,
        lambda: validate_tree(spark, source_dir, tree, quality),
        lambda: write_manifest(spark, tree, manifest),
    )
    provenance_fields = {
        "source_check": "verified" if conversion.source_verified else "unchecked",
        "manifest_source_url": Manifest.load(spark, manifest).document["source_url"],
        "quality_source_url": quality.read_json()["source_url"],
    }
    report_rows = (
        {
            "table_name": result.table_name,
            "stored_rows": result.parquet_rows,
            "source_db_sha256": _source_hash(table),
            **provenance_fields,
        }
        for table, result in zip(open_tables(tree), validation.tables)
    )
    return create_report_df(
        spark,
        report_rows,
        "table_name string, source_check string, stored_rows bigint, source_db_sha256 string,"
        " manifest_source_url string, quality_source_url string",
    )
