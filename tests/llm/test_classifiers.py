"""Tests for the quality and language classifiers, covering algebraic properties and edge cases."""

from __future__ import annotations

import itertools
from collections import Counter

import numpy as np
import pytest

from bidlake.llm import language, quality
from bidlake.llm.language import learn_languages, with_language
from bidlake.llm.quality import (
    FactorisationMachine,
    Features,
    fit_quality,
    with_quality,
)
from tests.builders import make_df
from tests.llm.corpus import make_documents_df, generate_text


def test_logits_match_explicit_pairwise_sum():
    rng = np.random.default_rng(1)
    model = FactorisationMachine(0.5, rng.normal(size=9), rng.normal(size=(3, 9)))
    indices = np.array([0, 4, 5, 8])
    values = rng.normal(size=4)
    pairs = itertools.combinations(model.factors.T[indices] * values[:, None], 2)
    expected = 0.5 + model.weights[indices] @ values + sum(a @ b for a, b in pairs)
    assert model.logits(Features(np.array([0, 4]), indices, values)) == pytest.approx(
        [expected]
    )


def test_factorisation_machine_learns_nonlinear_interaction():
    features = Features(
        np.arange(0, 9, 2), np.array([0, 2, 0, 3, 1, 2, 1, 3]), np.ones(8)
    )
    labels = np.array([1, 0, 0, 1])
    scores = quality.sigmoid(
        FactorisationMachine.fit(features, labels).logits(features)
    )
    assert scores == pytest.approx(labels, abs=0.1)


def test_quality_model_learns_text_and_metadata_features_from_bounded_sample(spark):
    def make_row(n: int) -> tuple:
        text = generate_text(n, 30 + n % 50)
        return (
            n,
            text.upper().replace(" ", "!! ") if n % 3 == 1 else text,
            f"site {n % 3 == 2}",
        )

    edge_cases = [
        (900, None, None),
        (900, "", None),
        (None, generate_text(0, 200_000), "site False"),
    ]
    df = make_documents_df(
        spark,
        [*map(make_row, range(400)), *[make_row(0)] * 200, *edge_cases],
        "site string",
    )
    labels = [(n, int(n % 3 == 0)) for n in range(300)] * 2 + [
        (None, 1),
        (301, None),
        (302, 7),
    ]
    model = fit_quality(
        df, make_df(spark, labels, "doc_id bigint, quality int"), ["site"], 150
    )
    scores = with_quality(df, model).select("doc_id", "score").distinct().collect()
    assert len(scores) == 402 and all(0 <= score <= 1 for _, score in scores)
    assert all((dict(scores)[n] > 0.5) == (n % 3 == 0) for n in range(300, 400))

    filtered_df = quality.drop_low_quality(df, model)
    assert filtered_df.dtypes == df.dtypes
    assert {row.doc_id for row in filtered_df.collect()} == {
        n for n, score in scores if score >= 0.3
    }


def test_quality_score_is_one_half_without_matching_labels(spark):
    df = make_documents_df(spark, [(1, "some words"), (2, None)])
    model = fit_quality(df, make_df(spark, [(3, 1)], "doc_id bigint, quality int"))
    assert [row.score for row in with_quality(df, model).collect()] == [0.5, 0.5]


def trigram_vector(letters: str) -> np.ndarray:
    first, second, third = map(ord, letters)
    return language.trigram_vectors(
        np.array([first << 42 | second << 21 | third]), 2048
    )[0]


def test_trigram_vector_is_order_sensitive_product_of_letter_vectors():
    abc, abd, xyc, xyd, cba = map(trigram_vector, ("abc", "abd", "xyc", "xyd", "cba"))
    assert (abc * abd == xyc * xyd).all()
    assert abs(abc @ cba) < 200 and abs(abc @ abd) < 200


def test_profile_is_weighted_sum_of_trigram_vectors():
    texts = [f"Ka-ka, 12 KA! {generate_text(1, 600)}", "42", "é"]
    normalized = f" ka ka ka {generate_text(1, 600)} "
    counts = Counter(normalized[i : i + 3] for i in range(len(normalized) - 2))
    weighted_sum = sum(
        round(8 * count**0.5) * trigram_vector(trigram)
        for trigram, count in counts.items()
    )
    profiles = language.bundle_profiles(
        *language.count_trigrams(texts, np.arange(3)), 3, 2048
    )
    assert (profiles == [weighted_sum, np.zeros(2048), 8 * trigram_vector(" é ")]).all()


def test_detects_languages_across_scripts_and_returns_und_without_letters(spark):
    syllables = {
        "aa": ("ka", "ro", "mi"),
        "bb": ("ak", "or", "im"),
        "el": "αβγδε",
        "zh": "天地人山水",
    }
    train_rows = [
        (n, generate_text(n, 60, syllables[lang]), lang)
        for lang in syllables
        for n in range(5)
    ]
    relabelled_rows = [(n, text, "ez") for n, text, lang in train_rows if lang == "el"]
    invalid_rows = [
        (None, None, "null text"),
        (1, "123", "digits"),
        (2, "no language", None),
    ]
    train_df = make_documents_df(
        spark, train_rows + relabelled_rows + invalid_rows, "lang string"
    )
    profiles = learn_languages(train_df)
    assert profiles.languages == ["aa", "bb", "el", "ez", "zh"]

    eval_rows = [
        (0, generate_text(-1, size, syllables[lang]), lang)
        for lang in syllables
        for size in (4, 10**5)
    ]
    eval_rows += [(None, text, "und") for text in (None, "", "12 -- ² ́")]
    for row in with_language(
        make_documents_df(spark, eval_rows, "lang string"), profiles
    ).collect():
        assert row.lang_pred == row.lang and (0 < row.score <= 1) == (row.lang != "und")
    with pytest.raises(ValueError, match="more than 4 languages"):
        learn_languages(train_df, max_languages=4)


def test_language_is_undetermined_without_profiles(spark):
    df = make_documents_df(spark, [(1, "words", None)], "lang string")
    result_df = with_language(df, learn_languages(df))
    assert result_df.select("lang_pred", "score").collect() == [("und", 0)]
