"""Copy partitions byte for byte, and verify a mirror using only its manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit

from bidlake.dataset.manifest import Manifest
from bidlake.sources.files import copy_files, with_hashes
from bidlake.sources.locations import Location, PathLike, file_writer
from bidlake.sources.scratch import materialize, output_location
from bidlake.sources.tree import ConvertedTable, open_tables, list_tree_files

OK = "ok"

_FILE_STATUS = """
    CASE WHEN size_bytes IS NULL THEN 'missing'
         WHEN size_bytes <> listed_bytes THEN 'size_differs'
         WHEN sha256 <> listed_sha256 THEN 'hash_differs'
         ELSE 'ok' END AS status
"""
_PARTITION_STATUS = """
    CASE WHEN every(status = 'unlisted') THEN 'unlisted'
         WHEN any(status = 'missing') THEN 'missing'
         WHEN any(status = 'size_differs') THEN 'size_differs'
         WHEN any(status = 'hash_differs') THEN 'hash_differs'
         WHEN any(status = 'unlisted') THEN 'extra_files'
         ELSE 'ok' END AS status
"""


def copy_table(table: ConvertedTable, target_tree: Location) -> ConvertedTable:
    """Copy only the table's partitions to `target_tree`, where the table must not exist yet."""
    target_table = ConvertedTable(
        target_tree, table.spec, table.label_column, table.folder_key
    )
    if target_table.root.exists():
        raise FileExistsError(f"{target_table.root} is in the way")
    target_uri = concat(
        lit(str(target_table.folder(""))), "label", lit("/"), "file_name"
    )
    copy_files(table.data_files().withColumn("target_uri", target_uri))
    table.copy_provenance(target_table.labels(), target_table)
    return target_table


def _verify_files(manifest: Manifest, mirror: Location) -> DataFrame:
    """Return the status of each file in the manifest or mirror. Files are hashed, never parsed."""
    key_cols = ("table_name", "year_label", "path")
    expected = manifest.files().select(
        *key_cols,
        "row_count",
        col("size_bytes").alias("listed_bytes"),
        col("sha256").alias("listed_sha256"),
        concat(lit(f"{mirror}/"), "path").alias("uri"),
    )
    checked = with_hashes(expected).selectExpr(*key_cols, "row_count", _FILE_STATUS)
    unlisted = list_tree_files(open_tables(mirror)).join(expected, "path", "left_anti")
    return checked.unionByName(
        unlisted.selectExpr(*key_cols, "'unlisted' AS status"), allowMissingColumns=True
    )


def check_mirror(
    spark: SparkSession,
    manifest_path: PathLike,
    mirror: PathLike,
    refetch_path: PathLike | None = None,
) -> DataFrame:
    """Return the `status` and `manifest_rows` of each partition in the manifest or the mirror.

    Statuses, in order of precedence, are 'unlisted', 'missing', 'size_differs', 'hash_differs',
    'extra_files' and 'ok'. The paths of files to download again are written, one per line,
    to the new folder `refetch_path`.
    """
    manifest = Manifest.load(spark, manifest_path)
    file_statuses = materialize(
        _verify_files(manifest, Location.of(spark, mirror)), "verdicts"
    )
    failed_paths = file_statuses.filter("status NOT IN ('ok', 'unlisted')").select(
        "path"
    )
    file_writer(failed_paths).text(str(output_location(spark, refetch_path, "refetch")))
    return file_statuses.groupBy("table_name", "year_label").agg(
        expr(_PARTITION_STATUS), F.sum("row_count").alias("manifest_rows")
    )
