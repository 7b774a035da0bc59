"""Language identification with hyperdimensional profiles.

Each letter has a fixed random bipolar (+1/-1) vector. A trigram's vector binds its three letters:
their vectors are rotated by position and multiplied. A profile bundles trigram vectors by summing
them, and a text is assigned the language whose profile has the highest cosine similarity to its own
(Joshi, Halseth and Kanerva, "Language Geometry Using Random Indexing", 2016).

Each trigram is weighted by the square root of its count, so that a few very common trigrams, or
one heavily repeated word, cannot dominate the profile.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, posexplode

from bidlake.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    run_starts,
    splitmix64,
    iter_slices,
)
from bidlake.llm.frames import valid_utf8_text, with_fields

UNDETERMINED = "und"
DIMENSIONS = 2048
MAX_LANGUAGES = 2000

_LETTER_BITS = 21
_WORD_SEPARATOR = ord(" ")
_SLICE_BYTES = 1 << 19
_TRIGRAM_BATCH_SIZE = 512


def _extract_letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased letter and mark code points, words space-padded, and their text indices."""
    texts = [
        f" {text.lower()} " if any(map(str.isalpha, text)) else "" for text in texts
    ]
    codes = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    symbols = np.full(codes.max(initial=0) + 1, _WORD_SEPARATOR)
    for code in np.flatnonzero(np.bincount(codes)):
        if unicodedata.category(chr(code))[0] in "LM":
            symbols[code] = code
    codes = symbols[codes]
    text_ids = parent_indices(
        lengths_to_offsets(np.array([len(text) for text in texts]))
    )
    keep_mask = (codes != _WORD_SEPARATOR) | run_starts(codes) | run_starts(text_ids)
    return codes[keep_mask], text_ids[keep_mask]


def count_trigrams(texts: list[str], groups: np.ndarray) -> tuple[np.ndarray, ...]:
    """Count trigrams per group of texts. Return parallel arrays of groups, trigrams and counts."""
    codes, text_ids = _extract_letters(texts)
    same_text = text_ids[:-2] == text_ids[2:]
    trigrams = (
        codes[:-2] << 2 * _LETTER_BITS | codes[1:-1] << _LETTER_BITS | codes[2:]
    )[same_text]
    encoded = pa.array(trigrams).dictionary_encode()
    pairs = (
        groups[text_ids[2:][same_text]].astype(np.int64) << 32
        | encoded.indices.to_numpy()
    )
    pairs, counts = np.unique(pairs, return_counts=True)
    return pairs >> 32, encoded.dictionary.to_numpy()[pairs & 0xFFFFFFFF], counts


def trigram_vectors(trigrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Return one bipolar vector per trigram. Binding multiplies signs by XOR on packed bits."""
    word_indices = np.arange(dimensions // 64, dtype=np.uint64)
    packed = np.zeros((len(trigrams), len(word_indices)), np.uint64)
    for position in range(3):
        letters = trigrams >> position * _LETTER_BITS & (1 << _LETTER_BITS) - 1
        vectors = splitmix64(
            letters.astype(np.uint64)[:, None] << np.uint64(32) | word_indices
        )
        packed ^= np.roll(vectors, position, axis=1)
    return (1 - 2 * np.unpackbits(packed.view(np.uint8), axis=1).view(np.int8)).astype(
        np.float32
    )


def bundle_profiles(
    groups: np.ndarray,
    trigrams: np.ndarray,
    counts: np.ndarray,
    num_groups: int,
    dimensions: int,
) -> np.ndarray:
    """Sum trigram vectors into one profile per group. Integer weights avoid rounding errors."""
    encoded = pa.array(trigrams).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy()
    columns = encoded.indices.to_numpy()
    weights = np.rint(8 * np.sqrt(counts))
    exact_dtype = (
        np.float32
        if weights.max(initial=0) * _TRIGRAM_BATCH_SIZE < 2**24
        else np.float64
    )
    order = np.argsort(columns)
    starts = np.arange(0, len(vocabulary), _TRIGRAM_BATCH_SIZE)
    profiles = np.zeros((num_groups, dimensions))
    for start, batch in zip(
        starts, np.split(order, np.searchsorted(columns[order], starts[1:]))
    ):
        vectors = trigram_vectors(
            vocabulary[start : start + _TRIGRAM_BATCH_SIZE], dimensions
        )
        present = np.bincount(groups[batch], minlength=num_groups) > 0
        matrix = np.zeros((present.sum(), len(vectors)), exact_dtype)
        matrix[(np.cumsum(present) - 1)[groups[batch]], columns[batch] - start] = (
            weights[batch]
        )
        profiles[present] += matrix @ vectors
    return profiles


def _unit_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)


@dataclass(frozen=True)
class LanguageProfiles:
    """Language labels in code point order, with one row of `prototypes` per language."""

    languages: list[str]
    prototypes: np.ndarray

    def identify(self, texts: list[str]) -> pa.StructArray:
        trigram_counts = count_trigrams(texts, np.arange(len(texts)))
        profiles = bundle_profiles(
            *trigram_counts, len(texts), self.prototypes.shape[1]
        )
        similarities = np.einsum(
            "td,ld->tl", _unit_rows(profiles), _unit_rows(self.prototypes)
        )
        similarities[~profiles.any(axis=1)] = -np.inf
        similarities = np.column_stack([np.full(len(texts), -np.inf), similarities])
        labels = pa.array([UNDETERMINED, *self.languages]).take(
            similarities.argmax(axis=1)
        )
        scores = pa.array(similarities.max(axis=1).clip(0, 1))
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])


def learn_languages(
    documents: DataFrame,
    dimensions: int = DIMENSIONS,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageProfiles:
    """Train one prototype per `lang` on the full `text` of every labelled document.

    Trigrams are pre-aggregated within tasks and summed by language and trigram, so no task has to
    hold all of a language's documents. Only the prototypes are collected to the driver. More than
    `max_languages` labels raises ValueError, as it suggests the column does not hold languages.
    """
    if dimensions % 64 or dimensions < 256:
        raise ValueError("dimensions must be a multiple of 64, and 256 at least")

    def count_batch_trigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch["lang"].dictionary_encode()
            offset = 0
            for texts in iter_slices(batch["text"]):
                groups = languages.indices.slice(offset, len(texts)).to_numpy()
                groups, trigrams, counts = count_trigrams(texts.to_pylist(), groups)
                labels = languages.dictionary.take(groups)
                offset = offset + len(texts)
                yield pa.record_batch(
                    {"lang": labels, "trigram": trigrams, "count": counts}
                )

    def build_partial_profiles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch["lang"].dictionary_encode()
            arrays = (
                x.to_numpy()
                for x in (languages.indices, batch["trigram"], batch["count"])
            )
            sums = bundle_profiles(*arrays, len(languages.dictionary), dimensions)
            yield pa.record_batch(
                {"lang": languages.dictionary, "sums": pa.array(list(sums))}
            )

    labelled_df = documents.select(
        col("lang").cast("string"), valid_utf8_text().alias("text")
    )
    prototype_table = (
        labelled_df.toDF("lang", "text")
        .dropna()
        .mapInArrow(count_batch_trigrams, "lang string, trigram long, count long")
        .groupBy("lang", "trigram")
        .agg(F.sum("count").alias("count"))
        .mapInArrow(build_partial_profiles, "lang string, sums array<double>")
        .select("lang", posexplode("sums").alias("dimension", "value"))
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .limit(max_languages * dimensions + 1)
        .toArrow()
        .sort_by([("lang", "ascending"), ("dimension", "ascending")])
    )
    if prototype_table.num_rows > max_languages * dimensions:
        raise ValueError(f"the column lang holds more than {max_languages} languages")
    prototypes = prototype_table["value"].to_numpy().reshape(-1, dimensions)
    return LanguageProfiles(
        prototype_table["lang"].to_pylist()[::dimensions], prototypes
    )


def with_language(documents: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Add `lang_pred`, predicted from the full `text`, and its cosine similarity `score` (0 to 1).

    Texts that are null or have no letters get 'und' with score 0, as do all texts if no languages
    were trained. Ties are broken by the code point order of the labels. Identical texts get
    identical results, and there is no shuffle.
    """

    @arrow_udf("lang_pred string, score double")
    def identify(texts: pa.Array) -> pa.Array:
        chunks = iter_slices(texts, _SLICE_BYTES)
        return pa.concat_arrays(
            [profiles.identify(chunk.to_pylist()) for chunk in chunks]
        )

    return with_fields(documents, identify(valid_utf8_text()))
