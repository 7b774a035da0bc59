"""Tests for source mixing targets and repeat counts against hand-computed values."""

from __future__ import annotations

from collections import Counter
from dataclasses import replace

import pytest

from bidlake.llm.mixing import (
    Recipe,
    cyclic_weights,
    mix_sources,
    named_weights,
    plan_mix,
)
from tests.llm.corpus import make_documents_df

CYCLIC_RECIPE = Recipe(cyclic_weights([1, 2, 3]))


def test_redistributes_budget_until_no_source_exceeds_its_cap(spark):
    # Of the 1,000-word budget, 'a' is capped at 30, then 'b' at 390. The rest is split 1 : 1 : 2.
    sizes = {"B": 400, "a": 10, "b": 130, "é": 160, None: 300}
    rows = [
        (n, "word\t" * size, source) for n, (source, size) in enumerate(sizes.items())
    ]
    plan = plan_mix(
        make_documents_df(spark, rows, "source string"), CYCLIC_RECIPE
    ).collect()
    assert {row.source: (row.size, row.source_size) for row in plan} == {
        source: (size, size) for source, size in sizes.items()
    }
    targets = {row.source: row.target for row in plan}
    assert targets == pytest.approx({"B": 145, "a": 30, "b": 390, "é": 145, None: 290})
    assert {row.copies for row in plan if row.source in ("a", "b")} == {3}


def test_sampling_approximates_targets_and_is_deterministic(spark):
    rows = [
        (n, "w " * (1 + n % 9), "hot" if n % 3 else f"s{n % 2}") for n in range(9000)
    ]
    df = make_documents_df(spark, rows, "source string")
    plan = plan_mix(df, CYCLIC_RECIPE).collect()
    sampled_sizes = Counter()
    for row in plan:
        sampled_sizes[row.source] += row.size * row.copies
        assert row.rate - 1 < row.copies < row.rate + 1
    assert sampled_sizes == pytest.approx(
        {row.source: row.target for row in plan}, rel=0.06
    )

    mixed_df = mix_sources(df.repartition(7), CYCLIC_RECIPE)
    assert mixed_df.dtypes == df.dtypes
    expected_copies = Counter({row.doc_id: row.copies for row in plan})
    assert Counter(row.doc_id for row in mixed_df.collect()) == expected_copies


def test_multiple_trials_reduce_sampling_error_for_small_uneven_sources(spark):
    rows = [(n, "w " * (1 + n * n % 97), f"s{n % 20}") for n in range(600)]
    df = make_documents_df(spark, rows, "source string")

    def max_relative_error(recipe: Recipe) -> float:
        target_ratios = Counter()
        for row in plan_mix(df, recipe).collect():
            target_ratios[row.source] += row.size * row.copies / row.target
        return max(abs(ratio - 1) for ratio in target_ratios.values())

    assert (
        max_relative_error(CYCLIC_RECIPE)
        < 0.04
        < 0.15
        < max_relative_error(replace(CYCLIC_RECIPE, trials=1))
    )
    with pytest.raises(ValueError, match="one trial"):
        replace(CYCLIC_RECIPE, trials=0)


def test_sources_without_words_or_weight_are_not_sampled(spark):
    rows = [
        (1, None, "blank"),
        (2, " ", "blank"),
        (3, "w w", "unnamed"),
        (4, None, None),
    ]
    rows += [(None, "w", None)] * 2
    recipe = Recipe(named_weights({"blank": 5, None: 1}), share=10, max_repeats=2)
    plan_df = plan_mix(make_documents_df(spark, rows, "source string"), recipe)
    assert Counter(plan_df.select("doc_id", "size", "target", "copies").collect()) == {
        (1, 0, 0, 0): 1,
        (2, 0, 0, 0): 1,
        (3, 2, 0, 0): 1,
        (4, 0, 4, 2): 1,
        (None, 1, 4, 2): 2,
    }
