"""Convert raw documents to training tokens: filter, deduplicate, mix and tokenize.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
All stages except the last preserve their input columns. Each result is checkpointed as Parquet
under `spark.checkpoint.dir` before the next stage reads it, so losing an executor never causes a
completed stage to be recomputed.

Empty input produces empty output at every stage. Nulls, ties and duplicate rows are handled as
documented by each stage's operator in `bidlake.llm`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from bidlake.llm.bpe import Vocabulary, with_round_trip
from bidlake.llm.frames import read_table, settled
from bidlake.llm.line_dedup import drop_repeated_lines
from bidlake.llm.mixing import mix_sources
from bidlake.llm.near_dedup import drop_near_duplicates
from bidlake.llm.quality import drop_low_quality
from bidlake.llm.queries import STANDARD_MIX, quality_model


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by a classifier trained on the labelled documents in `sf_dir`.

    Null text is scored as an empty string. Identical rows are either all kept or all dropped.
    """
    return drop_low_quality(docs, quality_model(spark, sf_dir))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one line per group of similar lines and drop documents with no lines left.

    The first occurrence by id (nulls last) and line number is kept. Null, empty and blank texts
    pass through, and rows with the same id and text have the same lines removed. `n_chars` is
    recomputed from the remaining text.
    """
    return drop_repeated_lines(docs).withColumn("n_chars", length("text").cast("long"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per group of near-duplicates sharing 80% of their five-word shingles.

    The document with the smallest id (nulls last) is kept, as a single row even if it has exact
    duplicates. Null or blank text never matches another document.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to meet per-source targets. Copies keep the original id.

    A null source is treated as a separate source, null text has zero words, and duplicate rows
    are counted individually.
    """
    return mix_sources(docs, STANDARD_MIX)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with digests for verifying the encoding.

    Null or empty text yields no tokens. Each copy of a document yields a separate, identical row.
    """
    return with_round_trip(docs, Vocabulary.load()).select(
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "lang",
        "source",
        "token_ids",
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("source_mixing", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in `sf_dir`."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = settled(stage(spark, docs, sf_dir), name)
    return docs
