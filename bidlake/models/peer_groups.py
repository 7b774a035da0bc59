"""Cluster buyers into peer groups by purchasing behaviour for like-for-like comparison."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, expr, lit

from bidlake.plans.records import Records, Source
from bidlake.session import map_concurrently
from bidlake.sources.locations import PathLike
from bidlake.sources.scratch import materialize

FEATURES = ("single_bid_share", "march_share", "top_winner_share")
# k-means can converge to a poor local optimum, so fit with several seeds and keep the best model.
SEEDS = (1, 2, 3)


def _build_buyer_features(records: Records, min_awards: int) -> DataFrame:
    awards = records.awards("buyer", "bids", "contract_day", "sole_winner").dropna()
    buyer_winner_counts = awards.groupBy("buyer", "sole_winner").agg(
        count("*").alias("awards"),
        expr("count_if(bids = 1) AS single_bids"),
        expr("count_if(month(contract_day) = 3) AS in_march"),
    )
    buyers = buyer_winner_counts.groupBy("buyer").agg(
        F.sum("awards").alias("awards"),
        expr("sum(single_bids) / sum(awards) AS single_bid_share"),
        expr("sum(in_march) / sum(awards) AS march_share"),
        expr("max(awards) / sum(awards) AS top_winner_share"),
    )
    return buyers.filter(col("awards") >= min_awards)


def cluster_buyers(
    spark: SparkSession,
    source_dir: Source,
    clusters_path: PathLike | None = None,
    clusters: int = 4,
    min_awards: int = 5,
) -> DataFrame:
    """Return each buyer's cluster and its shares of single-bid, March and top-winner awards.

    Cluster sizes and feature means are written as a table to the new directory `clusters_path`.
    """
    buyers = materialize(
        _build_buyer_features(Records(spark, source_dir), min_awards), "buyers"
    )
    if buyers.isEmpty():
        clustered_df = buyers.withColumn("cluster_id", lit(0))
    else:
        features_df = buyers.withColumn("features", array_to_vector(array(*FEATURES)))
        estimators = [
            KMeans(k=clusters, seed=seed, predictionCol="cluster_id") for seed in SEEDS
        ]
        models = map_concurrently(
            spark, lambda estimator: estimator.fit(features_df), estimators
        )
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        clustered_df = best_model.transform(features_df).drop("features")
    feature_means = (avg(feature).alias(feature) for feature in FEATURES)
    summary = clustered_df.groupBy("cluster_id").agg(
        count("*").alias("buyers"), *feature_means
    )
    materialize(summary, "clusters", clusters_path)
    return clustered_df
