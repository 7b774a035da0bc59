"""A merge-on-read table that ingests a stream of changes without a full rewrite per batch.

Each batch is stored as a layer, and `merge` combines rows from any number of layers into one.
Writing a batch also compacts the newest layers into it, as long as each is at most twice the total
size of the layers after it. Layer sizes therefore halve from oldest to newest, total storage is at
most about twice that of the merged table, and write amplification is logarithmic.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from bidlake.sources.locations import Location
from bidlake.sources.partitioned import PartitionedTable
from bidlake.sources.writers import FileFormat

_LAYER = "layer"
# Layers are short-lived, so use a low compression level.
_FORMAT = FileFormat(zstd_level=1)


class LayeredTable:
    """A table stored as layers that are merged on read.

    `merge` must be associative: pre-merging parts of its input must not change the result.
    """

    def __init__(
        self, root: Location, schema: str, merge: Callable[[DataFrame], DataFrame]
    ):
        self.layers = PartitionedTable(root, _LAYER)
        self._schema, self._merge = schema, merge

    def read(self) -> DataFrame:
        df = self.layers.read(schema=self._schema).drop(_LAYER)
        return self._merge(df) if len(self.layers.labels()) > 1 else df

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a batch atomically and idempotently; replaying a `batch_id` is a no-op."""
        label = f"{batch_id:012}"
        if self.layers.has_applied(label):
            return
        labels_to_compact = self._due_for_merging()
        existing_df = self.layers.read(labels_to_compact, self._schema).drop(_LAYER)
        merged_df = self._merge(existing_df.unionByName(batch_df)).withColumn(
            _LAYER, lit(label)
        )
        self.layers.replace(labels_to_compact, merged_df, _FORMAT, label)

    def _due_for_merging(self) -> list[str]:
        labels, newer_bytes = [], 0
        for label, folder in reversed(self.layers.folders().items()):
            size = folder.total_size()
            if labels and size > 2 * newer_bytes:
                break
            labels.append(label)
            newer_bytes += size
        return labels if len(labels) > 1 else []
