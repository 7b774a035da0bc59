"""Apply an updated state dictionary to a stored table without reprocessing the source."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from bidlake.dataset.convert import build_table
from bidlake.operators.state_tagging import StateDictionary
from bidlake.plans.conversion import state_text
from bidlake.plans.specs import AOC_TENDERS
from bidlake.sources.locations import PathLike
from bidlake.sources.scrape import Scrape
from bidlake.sources.scratch import materialize
from bidlake.sources.tree import ConvertedTable


def retag_table(table: ConvertedTable, dictionary: StateDictionary) -> DataFrame:
    """Recompute each row's state and rewrite only the partitions that have changes.

    Returns counts of changed rows and their distinct texts by label, `old_state` and `new_state`.
    """
    table.finish_pending()
    label_column = table.label_column
    text = state_text(table.spec)
    existing_df = table.read_declared().withColumnRenamed("state", "old_state")
    text_counts = existing_df.groupBy(
        label_column, "old_state", text.alias("text")
    ).count()
    changes = (
        dictionary.tag(text_counts, col("text"), "new_state")
        .groupBy(label_column, "old_state", "new_state")
        .agg(F.sum("count").alias("row_count"), count("*").alias("organisations"))
    )
    # Materialize the report before the rewrite replaces its input files.
    changes = materialize(changes, "state-changes").filter(
        "old_state IS DISTINCT FROM new_state"
    )
    labels = [label for (label,) in changes.select(label_column).distinct().collect()]
    table.rewrite(
        dict.fromkeys(labels, 0), dictionary.tag(table.read_all_columns(labels), text)
    )
    return changes


def retag_states(
    spark: SparkSession, source_dir: PathLike, min_needle_length: int = 3
) -> DataFrame:
    """Convert award listings, retag them without the shortest search terms, and report changes."""
    dictionary = Scrape(spark, source_dir).dictionary.without_needles_below(
        min_needle_length
    )
    return retag_table(build_table(spark, source_dir, AOC_TENDERS), dictionary)
