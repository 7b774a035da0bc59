"""Mix sources to target weights by resampling documents, using only built-in expressions.

Each source gets a target word count, which determines its sampling rate. A document appears
floor(rate) times, plus once more if its normalised hash is below the rate's fractional part.
Results are therefore deterministic across reruns and task retries, regardless of partitioning.

A single sample can be far off target for a source with few documents or skewed document sizes. So
each source tries several seeds and keeps the one closest to its target (rejective sampling). The
trials read a narrow table of sizes and hashes, never the texts.

Documents are never grouped by source. Sizes are summed before the shuffle, and the rates table is
broadcast if it is small enough; otherwise, adaptive query execution splits skewed join partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from bidlake.llm.frames import text_or_empty, unpack_documents
from bidlake.operators.joins import lookup_join
from bidlake.operators.ordering import OrderedGroups
from bidlake.sources.scratch import materialize

# Adds a `weight` to a table with one row per `source`.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], default: float = 0.0
) -> Weighting:
    """Assign weights by source name. The key None matches documents with a null source."""
    weight = lit(float(default))
    for source, value in weights.items():
        weight = when(col("source").eqNullSafe(source), float(value)).otherwise(weight)
    return lambda sources: sources.withColumn("weight", weight)


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Assign `weights` round-robin to sources sorted by code point, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        keyed_sources = materialize(sources, "sources").withColumns(
            {"corpus": lit(0), "unnamed": isnull("source")}
        )
        numbered = OrderedGroups.of(
            keyed_sources, ["corpus"], ["unnamed", "source"]
        ).numbered()
        weight_index = ((col("position") - 1) % len(weights)).cast("int")
        weight = get(lit([float(value) for value in weights]), weight_index)
        return numbered.select(*sources.columns, weight.alias("weight"))

    return assign_weights


@dataclass(frozen=True)
class Recipe:
    """Mix configuration: the source weighting, and the output size as a `share` of all words.

    Each source is capped at `max_repeats` repetitions. Its shortfall is redistributed to the other
    sources by weight; if all are capped, the mix is smaller than requested. Sources without a
    positive weight are excluded. Each source keeps the best of `trials` samples, which can bias
    for or against a document that dominates its source; with one trial, all draws are independent.
    """

    weighting: Weighting
    share: float = 1.0
    max_repeats: float = 3.0
    seed: int = 0
    trials: int = 32

    def __post_init__(self) -> None:
        if self.trials < 1:
            raise ValueError("a mix needs one trial at least")


def word_count(text: Column | str = "text") -> Column:
    """Count words delimited by ASCII whitespace. Null text counts as 0."""
    return regexp_count(text_or_empty(text), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def _words_per_weight(sources: DataFrame, recipe: Recipe) -> float:
    """Increase words per unit of weight until uncapped sources fill the rest of the mix (water-filling)."""
    size = col("source_size")
    weight = col("weight")
    estimate = 0.0
    while True:
        is_capped = weight * estimate >= size * recipe.max_repeats
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum(size),
            F.sum(when(is_capped, size).otherwise(0)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if not uncapped_weight:
            return estimate
        next_estimate = (
            total_words * recipe.share - capped_words * recipe.max_repeats
        ) / uncapped_weight
        if next_estimate <= estimate:
            return estimate
        estimate = next_estimate


def _sampling_columns(recipe: Recipe) -> list[Column]:
    """Return columns for a document's `source`, word count (`size`) and sampling hash (`ticket`)."""
    return [
        col("source").cast("string").alias("source"),
        word_count().alias("size"),
        xxhash64(lit(recipe.seed), "doc_id", text_or_empty()).alias("ticket"),
    ]


def source_rates(document_sizes: DataFrame, recipe: Recipe) -> DataFrame:
    """Return each `source` with its `source_size` and `target` in words, and its sampling `rate`.

    `document_sizes` must contain each document's `source` and `size`.
    """
    source_sizes = document_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size")
    )
    weighted = recipe.weighting(source_sizes).withColumn(
        "weight", greatest("weight", lit(0.0))
    )
    sources = materialize(weighted.hint("rebalance"), "sources")
    size = col("source_size")
    max_repeats = lit(float(recipe.max_repeats))
    uncapped_target = col("weight") * _words_per_weight(sources, recipe)
    return sources.select(
        "source",
        "source_size",
        least(uncapped_target, size * max_repeats).alias("target"),
        when(size > 0, least(uncapped_target / size, max_repeats))
        .otherwise(0.0)
        .alias("rate"),
    )


def _copy_count() -> Column:
    """Compute a document's copy count by stochastically rounding `rate`, seeded by `ticket` and `trial`."""
    uniform_draw = shiftrightunsigned(xxhash64("ticket", "trial"), 11) / 2.0**53
    return floor("rate") + (uniform_draw < col("rate") - floor("rate")).cast("long")


def _with_best_trial(
    rates: DataFrame, document_sizes: DataFrame, num_trials: int
) -> DataFrame:
    """Add the `trial` closest to each source's target, breaking ties by lowest trial number."""
    absolute_error = F.abs(F.sum(col("size") * _copy_count()) - F.max("target"))
    best_trials = (
        lookup_join(document_sizes, rates, ["source"])
        .withColumn("trial", explode(lit(list(range(num_trials)))))
        .groupBy("source", "trial")
        .agg(absolute_error.alias("miss"))
        .groupBy("source")
        .agg(F.min(struct("miss", "trial"))["trial"].alias("trial"))
    )
    return materialize(lookup_join(rates, best_trials, ["source"]), "rates")


def _with_copies(documents: DataFrame, recipe: Recipe) -> DataFrame:
    document_sizes = materialize(documents.select(*_sampling_columns(recipe)), "sizes")
    rates = _with_best_trial(
        source_rates(document_sizes, recipe), document_sizes, recipe.trials
    )
    packed = documents.select(struct("*").alias("row"), *_sampling_columns(recipe))
    return lookup_join(packed, rates, ["source"]).withColumn("copies", _copy_count())


def plan_mix(documents: DataFrame, recipe: Recipe) -> DataFrame:
    """Add `size`, `source_size`, `target`, `rate` and the number of `copies` in the mix to each row.

    Null is treated as a separate source. A null or blank text has size 0 and uses its source's
    rate, which is 0 if the source has no words. Duplicate rows are counted separately and get the
    same number of copies. Empty input returns an empty result.
    """
    output_columns = "size", "source_size", "target", "rate", "copies"
    return unpack_documents(
        _with_copies(documents, recipe), {name: col(name) for name in output_columns}
    )


def mix_sources(documents: DataFrame, recipe: Recipe) -> DataFrame:
    """Replicate each row by its copy count from `plan_mix`, leaving its columns unchanged."""
    exploded_copies = explode(array_repeat(lit(0), col("copies").cast("int")))
    return unpack_documents(
        _with_copies(documents, recipe).select("row", exploded_copies)
    )
