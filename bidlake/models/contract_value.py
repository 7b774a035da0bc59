"""Predict contract values from similar work, so awards can be compared with an expected value."""

from __future__ import annotations

import logging

from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    exp,
    expr,
    greatest,
    least,
    lit,
    percentile_approx,
    year,
)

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

# Regularization strength: a word seen in about this many awards has its coefficient shrunk by half.
PRIOR_AWARDS = 20
# A value with several hundred digits parses as infinity, so its logarithm is capped at this.
MAX_LOG_VALUE = 700


def _period_tokens() -> Column:
    """Encode the period as cumulative tokens, three per doubling, so similar periods share most."""
    steps_expr = "sequence(0, int(3 * log2(completion_period_days)))"
    return expr(
        "IF(completion_period_days > 0,"
        f" transform({steps_expr}, step -> 'period>' || step), array_repeat('period', 8))"
    )


class ContractValueModel(TokenModel):
    """Ridge regression of log contract value on buyer, year, type, period and description."""

    model_class = LinearRegressionModel
    inputs = (
        "buyer",
        "contract_day",
        "tender_type",
        "tender_description",
        "completion_period_days",
    )

    @staticmethod
    def tokens() -> Column:
        return concat(
            category_tokens("buyer", col("buyer"), 3),
            category_tokens("year", year("contract_day"), 1),
            category_tokens("type", normal_form("tender_type"), 1),
            _period_tokens(),
            word_tokens("tender_description"),
        )

    @classmethod
    def train(cls, df: DataFrame) -> ContractValueModel:
        """Train on rows with the `inputs` columns and a positive `award_value`.

        Labels are clipped to 1.5 IQR beyond the quartiles, so that outliers from data entry or
        cleaning errors do not distort the fit.
        """
        df = df.withColumn("label", least(F.log("award_value"), lit(MAX_LOG_VALUE)))
        quartiles_expr = percentile_approx("label", [0.25, 0.5, 0.75])
        row_count, quartiles = df.agg(count("*"), quartiles_expr).first()
        q1, median, q3 = quartiles or (0.0, 0.0, 0.0)
        bounds = [q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)]
        estimator = LinearRegression(
            regParam=PRIOR_AWARDS / max(row_count, 1),
            standardization=False,
            maxIter=20,
            tol=1e-3,
        )
        clipped_df = df.withColumn("label", _clamp(col("label"), *bounds))
        return cls._fit(estimator, clipped_df, row_count, log_median=median)

    def score(self, df: DataFrame) -> DataFrame:
        """Replace the `inputs` columns with `expected_value`, which is always positive and finite."""
        expected_value = exp(_clamp(col("prediction"), -MAX_LOG_VALUE, MAX_LOG_VALUE))
        return self._predict(df, "expected_value", expected_value, lit(1.0))


def _clamp(value: Column, lower: float, upper: float) -> Column:
    return least(greatest(value, lit(lower)), lit(upper))


def estimate_contract_value(
    spark: SparkSession, source_dir: Source, model_path: PathLike | None = None
) -> DataFrame:
    """Train and save a `ContractValueModel`, and score every award with a non-null value."""
    awards = Records(spark, source_dir).awards(KEY, "value", *ContractValueModel.inputs)
    examples = ContractValueModel.encode(awards.filter("value IS NOT NULL")).select(
        KEY,
        split_name().alias("split_name"),
        col("value").alias("award_value"),
        "features",
    )
    examples = materialize(examples, "examples")
    model = ContractValueModel.train(examples.filter(TRAIN_FILTER))
    scored_df = model.score(examples)

    def compute_median_error(log_prediction: Column) -> Column:
        return percentile_approx(F.abs(F.log("award_value") - log_prediction), 0.5)

    errors = scored_df.filter(TEST_FILTER).agg(
        compute_median_error(F.log("expected_value")).alias("test_error"),
        compute_median_error(lit(model.card["log_median"])).alias(
            "test_error_of_constant_guess"
        ),
    )
    metrics = errors.first().asDict()
    log.info("median absolute log error on held-out awards: %s", metrics)
    model.save(output_location(spark, model_path, "value-model"), **metrics)
    return scored_df
