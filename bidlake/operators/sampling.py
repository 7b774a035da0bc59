"""Fixed-size sampling whose cost is nearly independent of table width."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set

from bidlake.operators.reuse import with_pushdown_barrier


def bottom_k_sample(
    df: DataFrame, sample_key: Column, size: int, tiebreaker: str
) -> DataFrame:
    """Return up to `size` rows with the smallest `sample_key`, which is added as column `draw`.

    When scanning many files, a first pass reads only the columns needed to pick the sample. Full
    rows are then read only from the files that contain a sampled row, at most `size` files.
    """
    sort_cols = ("draw", tiebreaker)
    df = df.withColumn("draw", sample_key)
    if len(df._jdf.inputFiles()) > size:
        file_path = col("_metadata.file_path")
        sampled_df = (
            df.select(*sort_cols, file_path.alias("file"))
            .orderBy(*sort_cols)
            .limit(size)
        )
        df = df.filter(file_path.isin(sampled_df.agg(collect_set("file")).first()[0]))
    return with_pushdown_barrier(df.orderBy(*sort_cols).limit(size))
