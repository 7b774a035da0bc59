"""Incrementally maintain converted, deduplicated and latest-record tables from scraper output."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lpad, unhex
from pyspark.sql.streaming import DataStreamWriter

from bidlake.dataset.upsert import latest_record
from bidlake.functions.hashing import row_hash
from bidlake.plans.conversion import convert_rows
from bidlake.plans.specs import AOC_DETAILS, AOC_TENDERS, KEY, TENDERS, YEAR_LABEL
from bidlake.sources.locations import PathLike
from bidlake.sources.partitioned import PartitionedTable
from bidlake.sources.writers import FileFormat
from bidlake.streaming.jobs import MergingJob, StreamJob


class ConvertedAwardPages(StreamJob):
    """Convert award pages and append them to a table partitioned by year. The job is stateless."""

    reads = (AOC_DETAILS.name,)

    @property
    def table(self) -> PartitionedTable:
        return PartitionedTable(self.folder / "table", YEAR_LABEL)

    def writer(self, pages: DataFrame) -> DataStreamWriter:
        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not self.table.has_applied(change_id := f"batch-{batch_id}"):
                converted_df = convert_rows(batch_df, AOC_DETAILS, self.dictionary)
                self.table.append(converted_df, FileFormat(), change_id)

        return pages.writeStream.foreachBatch(append_batch)

    def result(self) -> DataFrame:
        return self.table.read(schema=AOC_DETAILS.schema)


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch on `content`, keeping the first occurrence."""
    for batch in batches:
        yield batch.take(pc.index_in(pc.unique(batch["content"]), batch["content"]))


class DistinctAwardListings(StreamJob):
    """Append the first occurrence of each award listing, dropping even arbitrarily late duplicates.

    A single state store holds a 128-bit hash per listing. Each task deduplicates its Arrow batches
    before the shuffle, so that a heavily duplicated listing does not cause skew.
    """

    reads = (AOC_TENDERS.name,)
    visit_columns = ("sl_no", "detail_url", "partition_id")

    def writer(self, listings: DataFrame) -> DataStreamWriter:
        listings = listings.drop(*self.visit_columns)
        content_hash = row_hash(listings.columns)
        hex_parts = (
            lpad(F.hex(content_hash[field]), 16, "0") for field in ("high", "low")
        )
        hashed_df = listings.withColumn("content", unhex(concat(*hex_parts)))
        deduped_df = (
            hashed_df.mapInArrow(_deduplicate_batches, hashed_df.schema)
            .dropDuplicates(["content"])
            .drop("content")
        )
        writer = deduped_df.writeStream.format("parquet")
        return writer.options(path=str(self.folder / "table"), compression="zstd")

    def result(self) -> DataFrame:
        reader = self.spark.read.schema(AOC_TENDERS.source_schema)
        return reader.parquet(str(self.folder / "table")).drop(*self.visit_columns)


class CurrentTenders(MergingJob):
    """Keep the latest converted record per tender listing, with a running `deliveries` count."""

    reads = ("tender_rescrapes",)
    columns = (*TENDERS.columns, "arrival_no", YEAR_LABEL)
    schema = (
        f"{TENDERS.schema}, arrival_no bigint, {YEAR_LABEL} string, deliveries bigint"
    )

    def rows_of(self, batch_df: DataFrame) -> DataFrame:
        return convert_rows(
            batch_df, TENDERS, self.dictionary, (*self.columns, "1L AS deliveries")
        )

    def merge(self, df: DataFrame) -> DataFrame:
        latest_df = df.groupBy(KEY).agg(
            latest_record(self.columns).alias("visit"),
            F.sum("deliveries").alias("deliveries"),
        )
        return latest_df.select(KEY, "visit.*", "deliveries").select(
            *self.columns, "deliveries"
        )


def stream_convert_details(spark: SparkSession, source_dir: PathLike) -> DataFrame:
    """Convert award pages in a streaming job and return the main columns of the output table."""
    return ConvertedAwardPages.backfill(spark, source_dir).select(
        KEY,
        "tender_id",
        "year",
        YEAR_LABEL,
        "state",
        "contract_value",
        "num_bids_received",
        "selected_bidders",
    )


def stream_distinct_awards(spark: SparkSession, source_dir: PathLike) -> DataFrame:
    """Return award listings without the duplicates caused by overlapping result pages."""
    return DistinctAwardListings.backfill(spark, source_dir)


def stream_latest_tenders(spark: SparkSession, source_dir: PathLike) -> DataFrame:
    """Return the latest status and submission deadline for each rescraped tender."""
    return CurrentTenders.backfill(spark, source_dir).select(
        KEY,
        "arrival_no",
        "scraped_at",
        "status",
        "bid_submission_closing_date",
        YEAR_LABEL,
        "state",
        "deliveries",
    )
