"""Base classes for streaming jobs: inbox file source, checkpointing, and backfill from a scrape.

The scraper writes Parquet files at any depth under `<inbox>/<table name>/`. Each job stores its
checkpoint and output tables in a dedicated directory.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import floor, rand
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from bidlake.operators.state_tagging import StateDictionary
from bidlake.plans.conversion import is_valid_record
from bidlake.plans.specs import SOURCE_SCHEMAS
from bidlake.session import map_concurrently
from bidlake.sources.layered import LayeredTable
from bidlake.sources.locations import Location, PathLike, file_writer
from bidlake.sources.scrape import Scrape
from bidlake.sources.scratch import scratch_folder

BACKFILL_DELIVERIES = 3

_INBOX_OPTIONS = {
    "recursiveFileLookup": "true",
    "maxBytesPerTrigger": str(1 << 40),
    # By default, Spark ignores files more than a week older than the newest one it has seen.
    "maxFileAge": "36500d",
}
_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
# State never expires, so keep it on disk instead of the heap and checkpoint only per-batch changes.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _read_inbox_stream(spark: SparkSession, inbox: Location, table: str) -> DataFrame:
    reader = spark.readStream.schema(SOURCE_SCHEMAS[table]).options(**_INBOX_OPTIONS)
    return reader.parquet(str(inbox / table)).filter(is_valid_record())


class StreamJob(ABC):
    """A Structured Streaming query that reads from the inbox and writes to a table.

    Every state store writes files in each micro-batch, even when empty. `max_partitions` caps the
    shuffle partitions, and therefore the number of state stores, for small streams.

    Files that a running job wrote and later replaced are kept for `retention` to protect
    concurrent readers. The first micro-batch after that period deletes them.
    """

    reads: ClassVar[tuple[str, ...]]

    def __init__(
        self,
        folder: Location,
        dictionary: StateDictionary,
        max_partitions: int | None = None,
        retention: timedelta = timedelta(0),
    ):
        self.spark = folder.spark
        self.folder = folder
        self.dictionary = dictionary
        self.max_partitions = max_partitions
        self.retention = retention

    @abstractmethod
    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        """Build the query and its sink from one stream of valid records per table in `reads`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the output table."""

    def start(self, inbox: PathLike, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the query. `trigger` is passed to `DataStreamWriter.trigger`."""
        session, inbox = self._own_session(), Location.of(self.spark, inbox)
        streams = [_read_inbox_stream(session, inbox, table) for table in self.reads]
        writer = self.writer(*streams).option(
            "checkpointLocation", str(self.folder / "checkpoint")
        )
        return (writer.trigger(**trigger) if trigger else writer).start()

    def catch_up(self, inbox: PathLike) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(inbox, availableNow=True).awaitTermination()

    @classmethod
    def backfill(
        cls,
        spark: SparkSession,
        source_dir: PathLike,
        deliveries: int = BACKFILL_DELIVERIES,
    ) -> DataFrame:
        """Run the job on a completed scrape in a scratch directory and return the output table.

        Rows are split randomly into deliveries, so they arrive out of event-time order. The job
        stops after each delivery and restarts from its checkpoint.
        """
        scrape = Scrape(spark, source_dir)
        scratch_dir = scratch_folder(spark, "backfill")
        scan_tasks = sum(
            scrape.table(table).rdd.getNumPartitions() for table in cls.reads
        )
        num_tasks = max(scan_tasks, spark.sparkContext.defaultParallelism)
        job = cls(scratch_dir / "job", scrape.dictionary, num_tasks)
        inbox = scratch_dir / "inbox"

        def stage_deliveries(table: str) -> None:
            df = scrape.table(table).withColumn("delivery", floor(rand(0) * deliveries))
            file_writer(df).partitionBy("delivery").parquet(
                str(scratch_dir / "outbox" / table)
            )
            (inbox / table).make_folder()

        map_concurrently(spark, stage_deliveries, cls.reads)
        for index in range(deliveries):
            for table in cls.reads:
                if (
                    delivery_dir := scratch_dir / "outbox" / table / f"delivery={index}"
                ).exists():
                    delivery_dir.move_to(inbox / table / f"delivery-{index}")
            job.catch_up(inbox)
        return job.result()

    def _own_session(self) -> SparkSession:
        """Clone the session so that this stream's configuration does not affect other jobs."""
        session = self.spark.newSession()
        default = int(self.spark.conf.get(_SHUFFLE_PARTITIONS_KEY))
        overrides = {
            **_STATE_SETTINGS,
            _SHUFFLE_PARTITIONS_KEY: min(default, self.max_partitions or default),
        }
        for name, value in (self.spark.conf.getAll | overrides).items():
            if name in overrides or session.conf.isModifiable(name):
                session.conf.set(name, value)
        return session


class MergingJob(StreamJob):
    """A streaming job whose partial results can be merged across any set of micro-batches.

    The output table is the only state required, so data can arrive arbitrarily late. The cost of
    a micro-batch is roughly proportional to its size; see `LayeredTable`.
    """

    schema: ClassVar[str]

    def arrivals(self, *streams: DataFrame) -> DataFrame:
        """Return the single stream whose micro-batches are written to the table."""
        return streams[0]

    def rows_of(self, batch_df: DataFrame) -> DataFrame:
        """Convert a micro-batch to the table's `schema`. The rows need not be merged yet."""
        return batch_df

    @abstractmethod
    def merge(self, df: DataFrame) -> DataFrame:
        """Merge table rows that belong to the same entity."""

    @property
    def table(self) -> LayeredTable:
        return LayeredTable(self.folder / "table", self.schema, self.merge)

    def writer(self, *streams: DataFrame) -> DataStreamWriter:
        def write_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.table.layers.expire(self.retention)
            self.table.add(self.rows_of(batch_df), batch_id)

        return self.arrivals(*streams).writeStream.foreachBatch(write_batch)

    def result(self) -> DataFrame:
        return self.table.read()
