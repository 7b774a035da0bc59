"""Cluster similar texts into connected components, for both document and line deduplication.

`signing` computes SuperMinHash signatures, `banding` assigns texts that share an LSH bucket to cells,
`verification` checks candidate pairs on their full shingle sets, and `union_find` builds the components.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
)

from bidlake.llm.banding import assign_cells, find_shared_buckets
from bidlake.llm.frames import settled
from bidlake.llm.signing import SimilarityConfig, text_digest, text_tag
from bidlake.llm.verification import link_cells
from bidlake.operators.joins import lookup_join
from bidlake.sources.scratch import materialize

MAX_FILTER_WORDS = 1 << 19


def bloom_filter_by_tag(df: DataFrame, tags: DataFrame) -> DataFrame:
    """Keep rows whose `tag` is in `tags`, plus some false positives, using a bounded Bloom filter.

    Most texts have no near-duplicates, and this keeps them out of a shuffle. The false positive
    rate keeps rising beyond roughly ten million tags.
    """
    word_index = pmod("tag", lit(min(tags.count() // 4 + 1, MAX_FILTER_WORDS)))
    bitmask = expr(
        " | ".join(f"shiftleft(1L, int(tag >>> {shift}))" for shift in (46, 52, 58))
    )
    bloom_filter = tags.groupBy(word_index.alias("word")).agg(
        bit_or(bitmask).alias("bits")
    )
    might_contain = (word_index == col("word")) & (
        bitmask.bitwiseAND(col("bits")) == bitmask
    )
    return df.join(broadcast(bloom_filter), might_contain, "left_semi")


def _find_connected_components(
    candidates: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return each `digest` that matches another, with its component's minimum digest as `class`."""
    prefiltered = bloom_filter_by_tag(texts.select(text_tag(), "text"), candidates)
    candidate_texts = lookup_join(prefiltered, candidates, ["tag"], "inner").distinct()
    members = settled(candidate_texts.select("*", text_digest()), "members")
    members = members.select("tag", "digest", "text", explode("cells").alias("cell"))
    forest = link_cells(members, config)
    return forest.union(forest.select("parent", "parent").distinct()).toDF(
        "digest", "class"
    )


def find_component_representatives(
    signatures: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Map each `tag` and `digest` in a multi-row component to that component's minimum sort key, `first`.

    `signatures` is the materialized result of `compute_signatures(texts, config)` and must include
    the sort key column `place`.
    """
    signatures = signatures.filter("n_shingles > 0")
    candidates = settled(
        assign_cells(find_shared_buckets(signatures, config.bands)), "candidates"
    )
    duplicate_tags = signatures.groupBy("tag").count().filter("count > 1")
    candidate_tags = materialize(
        duplicate_tags.select("tag").union(candidates.select("tag")), "involved"
    )
    components = settled(
        bloom_filter_by_tag(signatures, candidate_tags)
        .groupBy("digest")
        .agg(
            *(F.min(name).alias(name) for name in ("tag", "place")),
            count("*").alias("copies"),
        )
        .join(_find_connected_components(candidates, texts, config), "digest", "left")
        .filter("copies > 1 OR class IS NOT NULL")
        .selectExpr("tag", "digest", "place", "coalesce(class, digest) AS class"),
        "classes",
    )
    representatives = components.groupBy("class").agg(F.min("place").alias("first"))
    return lookup_join(components, representatives, ["class"], "inner").select(
        "tag", "digest", "first"
    )
