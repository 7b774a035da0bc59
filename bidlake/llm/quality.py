"""A quality classifier: a factorisation machine over words, structure and metadata.

Each feature has a weight and a short vector of latent factors, and every pair of features in a
document adds the dot product of their factors to its score. These interactions add up to half the
difference between the squared sum and the sum of squares, so scoring is linear in the number of
features (Rendle, "Factorization Machines", 2010). The model is trained on a bounded sample and
then scores the full text of every document.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, floor, lit, log1p, xxhash64
from pyspark.sql.types import NumericType

from bidlake.llm.arrays import (
    lower_ascii,
    lengths_to_offsets,
    parent_indices,
    ranges,
    run_starts,
    iter_slices,
    span_hashes,
    to_byte_buffers,
    word_spans,
)
from bidlake.llm.frames import text_or_empty

THRESHOLD = 0.3
MAX_TRAINING_ROWS = 20_000

WORD_SLOTS = 1 << 12
METADATA_SLOTS = 1 << 8

# The fraction of a text's bytes in each class is used as a text statistic.
BYTE_CLASSES = (
    b"abcdefghijklmnopqrstuvwxyz",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    b"0123456789",
    b" \t",
    b"\n",
    b".",
    b",;:",
    b"!?",
    b"\"'()-",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    bytes(range(128, 256)),
)
NUM_STATISTICS = len(BYTE_CLASSES) + 6
NUM_LEVELS = 12
NUM_FEATURES = NUM_STATISTICS * NUM_LEVELS + METADATA_SLOTS + WORD_SLOTS

_MODEL_SCHEMA = "bias double, weights array<double>, factors array<double>"


class Features(NamedTuple):
    """A sparse feature matrix in CSR layout, with one row per document. No row is empty."""

    offsets: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> Features:
        lengths = self.offsets[row_indices + 1] - self.offsets[row_indices]
        entry_indices = ranges(self.offsets[row_indices], lengths)
        return Features(
            lengths_to_offsets(lengths),
            self.slots[entry_indices],
            self.values[entry_indices],
        )


def _byte_shares(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    num_rows = len(offsets) - 1
    counts = np.bincount(
        parent_indices(offsets) * 256 + data, minlength=num_rows * 256
    ).reshape(num_rows, 256)
    sizes = np.maximum(np.diff(offsets), 1)
    return [
        counts[:, list(byte_class)].sum(axis=1) / sizes for byte_class in BYTE_CLASSES
    ]


def features(texts: pa.Array, metadata: np.ndarray) -> Features:
    """Extract sparse features from each text and its row of hashed metadata.

    Each statistic is clipped to [0, 1] and linearly interpolated between the two nearest of its
    `NUM_LEVELS` features. Words are hashed, and their counts are normalised by text length.
    """
    data, offsets = to_byte_buffers(texts)
    num_rows = len(texts)
    starts, lengths, word_offsets = word_spans(data, offsets)
    text_indices = parent_indices(word_offsets)
    num_words = np.maximum(np.diff(word_offsets), 1)
    word_keys = text_indices << 32 | (
        span_hashes(lower_ascii(data), starts, lengths) >> 32
    ).view(np.int64)

    def average_per_word(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, weights, num_rows) / num_words

    sorted_keys = np.sort(word_keys)
    statistics = [
        *map(np.sqrt, _byte_shares(data, offsets)),
        np.log2(num_words) / 16,
        average_per_word(text_indices, lengths) / 16,
        average_per_word(text_indices[lengths <= 3]),
        average_per_word(text_indices[~run_starts(word_keys)]),
        average_per_word(sorted_keys[run_starts(sorted_keys)] >> 32),
        np.sqrt(average_per_word(text_indices[lengths > 24])),
    ]
    level = np.column_stack(statistics).clip(0, 1) * (NUM_LEVELS - 1)
    lower_level = np.minimum(level.astype(np.int64), NUM_LEVELS - 2)
    lower_slots = lower_level + NUM_LEVELS * np.arange(NUM_STATISTICS)
    fixed_slots = np.hstack(
        [
            lower_slots,
            lower_slots + 1,
            NUM_STATISTICS * NUM_LEVELS + metadata % METADATA_SLOTS,
        ]
    )
    fixed_values = np.hstack(
        [1 - (level - lower_level), level - lower_level, np.ones(metadata.shape)]
    )

    flat_indices, counts = np.unique(
        text_indices * WORD_SLOTS + word_keys % WORD_SLOTS, return_counts=True
    )
    row_indices = np.concatenate(
        [
            np.repeat(np.arange(num_rows), fixed_slots.shape[1]),
            flat_indices // WORD_SLOTS,
        ]
    )
    slots = np.concatenate(
        [fixed_slots.ravel(), NUM_FEATURES - WORD_SLOTS + flat_indices % WORD_SLOTS]
    )
    values = np.concatenate(
        [fixed_values.ravel(), np.sqrt(counts / num_words[flat_indices // WORD_SLOTS])]
    )
    order = np.argsort(row_indices, kind="stable")
    return Features(
        lengths_to_offsets(np.bincount(row_indices, minlength=num_rows)),
        slots[order].astype(np.int16),
        values[order].astype(np.float32),
    )


@dataclass
class FactorisationMachine:
    """A factorisation machine with a `bias`, linear `weights` and `factors` of shape (rank, features)."""

    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def _forward(self, rows: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the logits, the factors scaled by feature value, and their per-row sums."""
        scaled_factors = self.factors.take(rows.slots, axis=1) * rows.values
        factor_sums = np.add.reduceat(scaled_factors, rows.offsets[:-1], axis=1)
        feature_terms = (
            self.weights[rows.slots] * rows.values - (scaled_factors**2).sum(axis=0) / 2
        )
        logits = (
            self.bias
            + np.add.reduceat(feature_terms, rows.offsets[:-1])
            + (factor_sums**2).sum(axis=0) / 2
        )
        return logits, scaled_factors, factor_sums

    def logits(self, rows: Features) -> np.ndarray:
        return self._forward(rows)[0]

    @classmethod
    def fit(
        cls,
        rows: Features,
        labels: np.ndarray,
        rank: int = 8,
        steps: int = 1200,
        batch_size: int = 64,
        learning_rate: float = 0.05,
        weight_decay: float = 1e-4,
    ) -> FactorisationMachine:
        """Minimise the logistic loss with AdaGrad. The bias is fixed at the labels' smoothed log odds."""
        rng = np.random.default_rng(0)
        odds = (labels.sum() + 1) / (len(labels) - labels.sum() + 1)
        parameters = np.zeros((rank + 1, NUM_FEATURES))
        model = cls(float(np.log(odds)), parameters[0], parameters[1:])
        model.factors[:] = rng.normal(0, 0.01, model.factors.shape)
        squared_gradient_sum = np.full_like(parameters, 1e-3)
        for _ in range(steps):
            batch_indices = rng.integers(len(labels), size=batch_size)
            batch = rows.take(batch_indices)
            logits, scaled_factors, factor_sums = model._forward(batch)
            row_indices = parent_indices(batch.offsets)
            weight_grads = ((sigmoid(logits) - labels[batch_indices]) / batch_size)[
                row_indices
            ] * batch.values
            entry_grads = [
                weight_grads,
                *(
                    weight_grads
                    * (factor_sums.take(row_indices, axis=1) - scaled_factors)
                ),
            ]
            gradient = np.stack(
                [np.bincount(batch.slots, grads, NUM_FEATURES) for grads in entry_grads]
            )
            gradient += weight_decay * parameters
            squared_gradient_sum += gradient**2
            parameters -= learning_rate * gradient / np.sqrt(squared_gradient_sum)
        return model


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


@dataclass(frozen=True)
class QualityModel:
    """A trained factorisation machine and the `metadata` columns it uses alongside the text."""

    machine: FactorisationMachine
    metadata: tuple[str, ...]


def _hashed_metadata(documents: DataFrame, column_names: Sequence[str]) -> Column:
    """Return one hash per column, bucketing numeric values by order of magnitude first."""

    def to_category(name: str) -> Column:
        if isinstance(documents.select(name).schema[0].dataType, NumericType):
            return floor(log1p(F.abs(col(name).cast("double"))))
        return col(name).cast("string")

    hashes = (xxhash64(lit(name), to_category(name)) for name in column_names)
    return F.array(*hashes).cast("array<long>")


def _feature_slices(texts: pa.Array, metadata: pa.ListArray) -> list[Features]:
    hashes = metadata.flatten().to_numpy()
    hashes = hashes.reshape(len(texts), len(hashes) // max(len(texts), 1))
    text_slices = list(iter_slices(texts))
    return list(
        map(
            features,
            text_slices,
            np.split(hashes, np.cumsum([len(x) for x in text_slices])),
        )
    )


def _fit_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fit a model and yield its parameters as one row. Yield nothing if the sample is empty."""
    if not (non_empty_batches := [batch for batch in batches if batch.num_rows]):
        return
    sample = pa.Table.from_batches(non_empty_batches)
    slots, values = sample["features"].flatten()
    rows = Features(
        lengths_to_offsets(pc.list_value_length(slots).to_numpy()),
        *(pc.list_flatten(array).to_numpy() for array in (slots, values)),
    )
    model = FactorisationMachine.fit(rows, sample["quality"].to_numpy())
    yield pa.record_batch(
        {
            "bias": [model.bias],
            "weights": [model.weights],
            "factors": [model.factors.ravel()],
        }
    )


def fit_quality(
    documents: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> QualityModel:
    """Fit a model to `labels` (`doc_id`, `quality`), ignoring labels other than 0 and 1.

    At most `max_training_rows` documents are sampled by a hash of the id. This bounds the size of
    the broadcast labels and, with at most `NUM_FEATURES` values per row, the training task's
    memory. A document with both labels is an example of both classes. If no documents are
    labelled, every text scores 0.5.
    """

    @arrow_udf("slots array<smallint>, values array<float>")
    def extract_features(texts: pa.Array, hashes: pa.Array) -> pa.Array:
        def as_struct(rows: Features) -> pa.Array:
            list_arrays = [
                pa.ListArray.from_arrays(rows.offsets, array) for array in rows[1:]
            ]
            return pa.StructArray.from_arrays(list_arrays, ["slots", "values"])

        return pa.concat_arrays(
            [as_struct(rows) for rows in _feature_slices(texts, hashes)]
        )

    sampled_labels = (
        labels.filter(col("quality").isin(0, 1) & col("doc_id").isNotNull())
        .select("doc_id", col("quality").cast("int"), xxhash64("doc_id").alias("draw"))
        .distinct()
        .orderBy("draw", "quality")
        .limit(max_training_rows)
    )
    inputs = documents.select(
        "doc_id",
        text_or_empty().alias("text"),
        _hashed_metadata(documents, metadata).alias("metadata"),
    )
    training_examples = inputs.join(broadcast(sampled_labels), "doc_id").select(
        xxhash64("draw", "quality", "text", "metadata").alias("draw"),
        "quality",
        extract_features("text", "metadata").alias("features"),
    )
    sample = training_examples.orderBy("draw").limit(max_training_rows)
    model = FactorisationMachine(
        0.0, np.zeros(NUM_FEATURES), np.zeros((1, NUM_FEATURES))
    )
    for bias, weights, factors in (
        sample.coalesce(1).mapInArrow(_fit_sample, _MODEL_SCHEMA).collect()
    ):
        model = FactorisationMachine(
            bias, np.array(weights), np.reshape(factors, (-1, NUM_FEATURES))
        )
    return QualityModel(model, tuple(metadata))


def _score(documents: DataFrame, model: QualityModel) -> Column:
    @arrow_udf("double")
    def score(texts: pa.Array, hashes: pa.Array) -> pa.Array:
        logits = [model.machine.logits(rows) for rows in _feature_slices(texts, hashes)]
        return pa.array(sigmoid(np.concatenate(logits)))

    return score(text_or_empty(), _hashed_metadata(documents, model.metadata))


def with_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add each document's `score`, the estimated probability that its label is 1.

    Null text is scored as empty text, and null metadata is treated as a separate category.
    Identical rows get identical scores, and no shuffle is needed.
    """
    return documents.withColumn("score", _score(documents, model))


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep documents that score at least `threshold`, with their columns unchanged."""
    return documents.filter(_score(documents, model) >= threshold)
