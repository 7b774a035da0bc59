"""A linear model over hashed tokens, saved with a model card of training metadata and metrics.

Feature hashing needs no vocabulary, so model size is bounded regardless of the number of distinct
words and buyers, and scoring is a single pass without a join.
"""

from __future__ import annotations

import math
from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar, Self

from pyspark.ml import Estimator, Model
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    coalesce,
    concat_ws,
    expr,
    lit,
    regexp_extract_all,
)

from bidlake.functions.text import normal_form
from bidlake.plans.specs import KEY
from bidlake.sources.locations import Location, PathLike

TRAIN_FILTER = "split_name = 'train'"
TEST_FILTER = "split_name = 'test'"

MIN_ROWS_PER_TASK = 10_000


def split_name() -> Column:
    """Assign a deterministic train/test split by key hash, holding out 3/16 of the records."""
    return expr(f"IF(md5({KEY}) < '3', 'test', 'train')")


def word_tokens(text_col: str) -> Column:
    """Tokenize text into distinct words, dropping uninformative bare numbers (e.g. wards, lots)."""
    words = regexp_extract_all(normal_form(text_col), lit(r"\b\d*+\p{Alpha}\w*"), 0)
    return coalesce(array_distinct(words), array())


def category_tokens(name: str, value: Column, weight: int) -> Column:
    """Encode a categorical feature as a `name=value` token repeated `weight` times.

    Repetition scales the feature, so it can outweigh a word under the same regularization penalty.
    """
    return array_repeat(concat_ws("=", lit(name), value), weight)


def write_model_card(folder: Location, card: dict) -> None:
    (folder / "card.json").write_json(card)


def read_model_card(folder: Location) -> dict:
    if (card := (folder / "card.json").read_json()) is None:
        raise FileNotFoundError(f"there is no model at {folder}")
    return card


@dataclass(frozen=True)
class TokenModel(ABC):
    """Base class for models over hashed tokens.

    Subclasses implement `tokens`. `fitted` is None if the training set was empty.
    """

    fitted: Model | None
    card: dict

    model_class: ClassVar[type[Model]]
    inputs: ClassVar[tuple[str, ...]]
    hash_slots: ClassVar[int] = 1 << 16

    @staticmethod
    @abstractmethod
    def tokens() -> Column:
        """Return an array of string tokens derived only from the `inputs` columns."""

    @classmethod
    def encode(cls, df: DataFrame) -> DataFrame:
        """Replace the `inputs` columns with a hashed `features` vector.

        Already encoded input is returned unchanged, so a reused DataFrame is only encoded once.
        """
        if "features" in df.columns:
            return df
        hasher = HashingTF(
            inputCol="_tokens", outputCol="features", numFeatures=cls.hash_slots
        )
        hashed = hasher.transform(df.withColumn("_tokens", cls.tokens()))
        return hashed.drop("_tokens", *cls.inputs)

    @classmethod
    def _fit(
        cls, estimator: Estimator, train_df: DataFrame, train_rows: int, **card
    ) -> Self:
        fitted = None
        if train_rows:
            # Each task sends a model-sized vector per iteration, so avoid small partitions.
            num_partitions = math.ceil(train_rows / MIN_ROWS_PER_TASK)
            fitted = estimator.fit(cls.encode(train_df).coalesce(num_partitions))
        return cls(fitted, {"train_rows": train_rows, **card})

    def _predict(
        self, df: DataFrame, output_col: str, prediction: Column, default: Column
    ) -> DataFrame:
        encoded = self.encode(df)
        passthrough_cols = encoded.drop("features").columns
        if self.fitted is None:
            return encoded.select(*passthrough_cols, default.alias(output_col))
        return self.fitted.transform(encoded).select(
            *passthrough_cols, prediction.alias(output_col)
        )

    def save(self, folder: Location, **test_metrics: float | None) -> None:
        """Save the model to a new folder and record its test metrics in `card.json`."""
        if self.fitted is not None:
            self.fitted.save(str(folder / "fitted"))
        write_model_card(folder, self.card | test_metrics)

    @classmethod
    def load(cls, spark: SparkSession, path: PathLike) -> Self:
        folder = Location.of(spark, path)
        card = read_model_card(folder)
        fitted = (
            cls.model_class.load(str(folder / "fitted")) if card["train_rows"] else None
        )
        return cls(fitted, card)
