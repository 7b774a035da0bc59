"""Predict which tenders will receive a single bid, using only features known before bidding."""

from __future__ import annotations

import logging

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, expr, lit, month

from bidlake.functions.text import normal_form
from bidlake.models.token_model import (
    TEST_FILTER,
    TRAIN_FILTER,
    TokenModel,
    split_name,
    category_tokens,
    word_tokens,
)
from bidlake.plans.records import Records, Source
from bidlake.plans.specs import KEY
from bidlake.sources.locations import PathLike
from bidlake.sources.scratch import materialize, output_location

log = logging.getLogger(__name__)

# Prior standard deviation of a word's effect on the log-odds. Determines the L2 penalty.
WORD_EFFECT = 0.1


class SingleBidModel(TokenModel):
    """Logistic regression over the buyer, the tender type, the month and the description."""

    model_class = LogisticRegressionModel
    inputs = ("buyer", "tender_type", "tender_description", "published_day")

    @staticmethod
    def tokens() -> Column:
        return concat(
            category_tokens("type", normal_form("tender_type"), 16),
            category_tokens("buyer", col("buyer"), 8),
            category_tokens("month", month("published_day"), 1),
            word_tokens("tender_description"),
        )

    @classmethod
    def train(cls, df: DataFrame) -> SingleBidModel:
        """Fit the model on a DataFrame with the `inputs` columns and the `single_bid` label."""
        row_count = df.count()
        estimator = LogisticRegression(
            family="binomial",
            regParam=WORD_EFFECT**-2 / max(row_count, 1),
            standardization=False,
            maxIter=20,
            tol=1e-4,
        )
        return cls._fit(
            estimator, df.withColumn("label", expr("int(single_bid)")), row_count
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Replace the `inputs` columns with `risk`, the predicted probability of a single bid."""
        return self._predict(
            df, "risk", vector_to_array(col("probability"))[1], lit(0.5)
        )


def _area_under_roc(scored: DataFrame) -> float | None:
    if scored.select("single_bid").distinct().count() < 2:
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0)
    return evaluator.evaluate(scored.withColumn("label", expr("int(single_bid)")))


def predict_single_bid(
    spark: SparkSession, source_dir: Source, model_path: PathLike | None = None
) -> DataFrame:
    """Train and save a `SingleBidModel`, then score every award with a non-null bid count."""
    awards = Records(spark, source_dir).awards(KEY, "bids", *SingleBidModel.inputs)
    examples = SingleBidModel.encode(awards.filter("bids IS NOT NULL")).select(
        KEY,
        split_name().alias("split_name"),
        expr("bids = 1 AS single_bid"),
        "features",
    )
    examples = materialize(examples, "examples")
    model = SingleBidModel.train(examples.filter(TRAIN_FILTER))
    scored = materialize(model.score(examples), "risks")
    auc = _area_under_roc(scored.filter(TEST_FILTER))
    log.info("area under the ROC curve on held-out awards: %s", auc)
    model.save(
        output_location(spark, model_path, "single-bid-model"), test_area_under_roc=auc
    )
    return scored
