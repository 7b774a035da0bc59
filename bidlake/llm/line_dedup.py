"""Remove lines that are near-duplicates of an earlier line anywhere in the corpus.

Lines are compared by their character shingles; see `similarity` for the method. In each connected
component of similar lines, the first by document id and line number is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    coalesce,
    col,
    collect_set,
    isnotnull,
    lit,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
)

from bidlake.functions.binding import let
from bidlake.llm.frames import (
    DOCUMENT_KEY,
    document_key,
    document_sort_key,
    valid_utf8_text,
    settled,
    unpack_documents,
    join_on_document_key,
)
from bidlake.llm.shingles import character_shingles
from bidlake.llm.signing import SimilarityConfig, compute_signatures
from bidlake.llm.similarity import find_component_representatives, bloom_filter_by_tag
from bidlake.operators.joins import lookup_join
from bidlake.operators.reuse import with_pushdown_barrier
from bidlake.sources.scratch import materialize, temporary_table

# LSH banding finds 99.96% of the pairs at the threshold, and 99.999% of those at 85% similarity.
LINE_SIMILARITY = SimilarityConfig(
    character_shingles, width=7, percent=80, bands=20, rows=5
)


def _split_lines(text: Column | str) -> Column:
    return split(valid_utf8_text(text), "\n")


def find_repeated_lines(
    documents: DataFrame, config: SimilarityConfig = LINE_SIMILARITY
) -> DataFrame:
    """Return the key of each document with duplicate lines, and their 0-based indices as `removed_lines`."""
    lines = (
        documents.select(*document_key(), _split_lines("text").alias("lines"))
        .select(*DOCUMENT_KEY, posexplode("lines").alias("line", "text"))
        .select(document_sort_key("line"), "text")
    )
    with temporary_table(
        documents.sparkSession, compute_signatures(lines, config), "signatures"
    ) as signatures:
        representatives = materialize(
            find_component_representatives(signatures, lines, config), "first-lines"
        )
        return settled(
            lookup_join(
                bloom_filter_by_tag(signatures, representatives),
                representatives,
                ["tag", "digest"],
                "inner",
            )
            .filter("place > first")
            .select("place.*")
            .groupBy(*DOCUMENT_KEY)
            .agg(sort_array(collect_set("line")).alias("removed_lines")),
            "repeated-lines",
        )


def _join_remaining_lines(lines: Column) -> Column:
    remaining_indices = array_except(sequence(lit(0), size(lines) - 1), "removed_lines")
    return array_join(transform(remaining_indices, lambda index: lines[index]), "\n")


def _with_lines_removed(documents: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each packed `row` with its `removed_lines` and deduplicated `text`."""
    deduplicated_text = when(
        isnotnull("removed_lines"), let(_split_lines("row.text"), _join_remaining_lines)
    )
    return join_on_document_key(
        documents, find_repeated_lines(documents, config)
    ).select(
        "row",
        deduplicated_text.otherwise(col("row.text")).alias("text"),
        coalesce("removed_lines", array()).alias("removed_lines"),
    )


def dedup_lines(
    documents: DataFrame, config: SimilarityConfig = LINE_SIMILARITY
) -> DataFrame:
    """Remove near-duplicate lines from each row's `text` and add their indices as `removed_lines`.

    Lines are split on line feeds. Comparison ignores case and surrounding whitespace, and a line
    shorter than a shingle only matches equal lines. Blank lines and null or empty texts are
    preserved. Null ids sort last. Rows with the same id and text count as one document and have
    the same lines removed. Empty input returns an empty result.
    """
    output_columns = "text", "removed_lines"
    return unpack_documents(
        _with_lines_removed(documents, config),
        {name: col(name) for name in output_columns},
    )


def drop_repeated_lines(
    documents: DataFrame, config: SimilarityConfig = LINE_SIMILARITY
) -> DataFrame:
    """Deduplicate like `dedup_lines`, but omit `removed_lines` and drop rows that become blank."""
    became_blank = (size("removed_lines") > 0) & ~col("text").rlike(r"\S")
    deduplicated = with_pushdown_barrier(_with_lines_removed(documents, config))
    return unpack_documents(deduplicated.filter(~became_blank), {"text": col("text")})
