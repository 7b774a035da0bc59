"""Working space in the shared folder that the cluster names in `spark.checkpoint.dir`."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from bidlake.sources.locations import Location, OwnedFolder, PathLike, file_writer


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if root := spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir():
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="bidlake-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> OwnedFolder:
    """Create an empty shared folder that is deleted when the application exits."""
    folder = Location.of(spark, _shared_root(spark)).new_folder(purpose)
    folder.remove_at_exit()
    return folder


def output_location(
    spark: SparkSession, target: PathLike | None, name: str
) -> Location:
    """Return the job's output location: `target` if given, otherwise an unused scratch path."""
    return (
        scratch_folder(spark, name) / name
        if target is None
        else Location.of(spark, target)
    )


def materialize(
    rows: DataFrame, name: str, target: PathLike | None = None
) -> DataFrame:
    """Write the rows as a Parquet table and read them back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics.
    """
    folder = output_location(rows.sparkSession, target, name)
    file_writer(rows).parquet(str(folder))
    return folder.spark.read.schema(rows.schema).parquet(str(folder))


@contextmanager
def temporary_table(
    spark: SparkSession, rows: DataFrame, name: str
) -> Iterator[DataFrame]:
    """Materialize the rows and read them with `spark`. The files are deleted on context exit."""
    folder = Location.of(spark, _shared_root(spark)).new_folder(name)
    try:
        yield materialize(rows, name, folder / name)
    finally:
        folder.remove()
