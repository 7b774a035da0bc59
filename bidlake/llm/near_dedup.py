"""Detect near-duplicate documents with SuperMinHash over word shingles. See `similarity` for the method."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from bidlake.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    pack_documents,
    document_sort_key,
    settled,
    text_or_empty,
    unpack_documents,
)
from bidlake.llm.shingles import word_shingles
from bidlake.llm.signing import SimilarityConfig, compute_signatures
from bidlake.llm.similarity import find_component_representatives
from bidlake.operators.joins import lookup_join
from bidlake.sources.scratch import materialize

# LSH banding misses about five in a million pairs at 80%, and fewer than one in 100 million at 85%.
DOCUMENT_SIMILARITY = SimilarityConfig(
    word_shingles, width=5, percent=80, bands=40, rows=6
)
STRICT_DOCUMENT_SIMILARITY = replace(DOCUMENT_SIMILARITY, percent=85)


def _assign_components(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's sort key (`place`), `n_shingles` and its component's minimum sort key (`first`)."""
    texts = documents.select(*document_key(), text_or_empty().alias("text")).select(
        document_sort_key(), "text"
    )
    signatures = materialize(compute_signatures(texts, config), "signatures")
    joined = lookup_join(
        signatures,
        find_component_representatives(signatures, texts, config),
        ["tag", "digest"],
    )
    return joined.selectExpr("place", "n_shingles", "coalesce(first, place) AS first")


def find_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = DOCUMENT_SIMILARITY
) -> DataFrame:
    """Return `doc_id`, `n_shingles`, `component_id` and `kept` for each row.

    `component_id` is the smallest id in the row's connected component, and `kept` is true if that
    is the row's own id. Null ids sort last. A text shorter than the shingle width forms a single
    shingle; a null or blank text has no shingles and matches nothing. Duplicate rows each produce
    an output row, empty input returns an empty result, and other columns are ignored.
    """
    return _assign_components(documents, config).selectExpr(
        "place.doc_id",
        "n_shingles",
        "first.doc_id AS component_id",
        "place.doc_id <=> first.doc_id AS kept",
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = DOCUMENT_SIMILARITY
) -> DataFrame:
    """Keep one row per component from `find_near_duplicates`, with its columns unchanged.

    Exactly one row is kept even if the smallest id or entire rows are duplicated.
    """
    key = struct(*DOCUMENT_KEY).alias("key")
    duplicates = (
        _assign_components(documents, config).filter("place > first").select("place.*")
    )
    duplicate_keys = settled(duplicates.select(key), "dropped")
    distinct_documents = (
        pack_documents(documents).select(key, "row").dropDuplicates(["key"])
    )
    return unpack_documents(
        distinct_documents.join(duplicate_keys.distinct(), "key", "left_anti")
    )
