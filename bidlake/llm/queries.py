"""Queries that run each operator on a folder of Parquet tables, returning a compact row per document.

The folder contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality) and
`pages` (page_id, url, html). Long outputs are replaced with digests so that runs are easy to compare.
"""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, octet_length, sha2, size

from bidlake.llm.bpe import Vocabulary, with_round_trip
from bidlake.llm.exact_dedup import find_exact_duplicates
from bidlake.llm.extraction import with_main_text
from bidlake.llm.frames import read_table, text_or_empty
from bidlake.llm.language import learn_languages, with_language
from bidlake.llm.line_dedup import dedup_lines
from bidlake.llm.mixing import Recipe, cyclic_weights, plan_mix
from bidlake.llm.near_dedup import STRICT_DOCUMENT_SIMILARITY, find_near_duplicates
from bidlake.llm.quality import THRESHOLD, QualityModel, fit_quality, with_quality
from bidlake.llm.suffix_dedup import remove_repeated_passages

STANDARD_MIX = Recipe(cyclic_weights([1, 2, 3]), share=1.0, max_repeats=3.0)

# DuckDB reference queries used to validate the Spark results.
EXACT_DUPLICATE_GROUPS_SQL = (
    Path(__file__).parent / "sql/exact_duplicate_groups.sql"
).read_text()
NEAR_DUPLICATE_GROUPS_SQL = (
    Path(__file__).parent / "sql/near_duplicate_groups.sql"
).read_text()


def in_fold(fold: int, num_folds: int) -> Column:
    """Check whether the CRC-32 of the id string modulo `num_folds` is `fold`. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def quality_model(spark: SparkSession, folder: str) -> QualityModel:
    """Train a quality model with `n_chars` as metadata, holding out a fifth of the labels."""
    training_labels = read_table(spark, folder, "labels").filter(~in_fold(0, 5))
    return fit_quality(
        read_table(spark, folder, "documents"), training_labels, metadata=["n_chars"]
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component at 85% Jaccard similarity of five-word shingles."""
    return find_near_duplicates(
        read_table(spark, folder, "documents"), STRICT_DOCUMENT_SIMILARITY
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality `score`, `predicted` label and `held_out` flag."""
    scored = with_quality(
        read_table(spark, folder, "documents"), quality_model(spark, folder)
    )
    predicted = (col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", in_fold(0, 5).alias("held_out"), "score", predicted)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's `copies` and sampled word count (`taken`) in the standard mix."""
    return plan_mix(read_table(spark, folder, "documents"), STANDARD_MIX).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each page's main `text` and its length in code points."""
    pages = with_main_text(read_table(spark, folder, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Report how much of each document is covered by duplicated 200-byte passages."""
    num_bytes = octet_length(text_or_empty()).cast("long")
    return remove_repeated_passages(read_table(spark, folder, "documents")).select(
        "doc_id",
        num_bytes.alias("n_bytes"),
        (num_bytes - octet_length("kept_bytes")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained on all but the `held_out` quarter."""
    documents = read_table(spark, folder, "documents")
    held_out = in_fold(2, 4)
    predictions = with_language(documents, learn_languages(documents.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's line-deduplicated `text`, with the count and indices of removed lines."""
    num_removed = size("removed_lines").cast("long").alias("n_removed")
    deduplicated = dedup_lines(read_table(spark, folder, "documents"))
    return deduplicated.select("doc_id", num_removed, "removed_lines", "text")


def token_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    encoded = with_round_trip(read_table(spark, folder, "documents"), Vocabulary.load())
    return encoded.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace differences."""
    return find_exact_duplicates(read_table(spark, folder, "documents"))
