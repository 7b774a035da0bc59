"""Train a sector classifier on tender titles and apply it to awards and unlabelled tenders."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    count,
    explode,
    expr,
    isnull,
    lit,
    md5,
    size,
    sort_array,
    unhex,
    when,
)

from bidlake.models.token_model import (
    TEST_FILTER,
    TRAIN_FILTER,
    read_model_card,
    split_name,
    word_tokens,
    write_model_card,
)
from bidlake.operators.joins import lookup_join
from bidlake.operators.reuse import union_all
from bidlake.plans.records import Records, Source
from bidlake.plans.specs import AOC_DETAILS, KEY, TENDER_DETAILS
from bidlake.sources.locations import Location, PathLike, file_writer
from bidlake.sources.scratch import materialize, output_location

log = logging.getLogger(__name__)

# Dirichlet smoothing: pseudo-counts added to each sector, distributed by corpus word frequency.
PRIOR_WORDS = 200


@dataclass(frozen=True)
class SectorModel:
    """Naive Bayes classifier over the words in the `text` column.

    Sectors are free text, so the number of classes is unbounded. The model is therefore stored as
    a table with one row per observed (`word`, `sector`) pair and applied with a join.
    """

    weights: DataFrame
    card: dict

    @classmethod
    def train(cls, df: DataFrame) -> SectorModel:
        """Fit the model on a DataFrame with `text` and `sector` columns."""
        df = df.select("sector", word_tokens("text").alias("words"))
        sector_stats = df.groupBy("sector").agg(
            count("*").alias("rows"), F.sum(size("words")).alias("size")
        )
        train_rows, total_words, majority_sector = sector_stats.selectExpr(
            "sum(rows)", "sum(size)", "min_by(sector, struct(-rows, sector))"
        ).first()
        word_counts = df.select("sector", explode("words").alias("word")).groupBy(
            "word", "sector"
        )
        word_counts = word_counts.agg(count("*").alias("uses"))
        word_totals = word_counts.groupBy("word").agg(F.sum("uses").alias("all_uses"))
        weights = lookup_join(
            lookup_join(word_counts, word_totals, ["word"]), sector_stats, ["sector"]
        ).selectExpr(
            "word",
            "sector",
            "uses / all_uses AS share",
            f"log1p(uses / all_uses * {total_words or 0} / {PRIOR_WORDS}) AS evidence",
            f"log1p(size / {PRIOR_WORDS}) AS cost_per_word",
            "ln(rows) AS prior",
        )
        card = {"train_rows": train_rows or 0, "commonest_sector": majority_sector}
        return cls(materialize(weights, "sector-weights"), card)

    def score(self, df: DataFrame) -> DataFrame:
        """Replace `text` with `predicted_sector`, scoring each distinct set of words once.

        Out-of-vocabulary words are ignored. A text with no known words gets the most frequent
        sector.
        """
        tokenized = df.withColumn("words", sort_array(word_tokens("text")))
        tokenized = tokenized.withColumn(
            "wording", unhex(md5(array_join("words", " ")))
        )
        word_sets = tokenized.select("wording", "words").distinct()
        words = word_sets.select("wording", explode("words").alias("word"))
        num_known_words = F.round(F.sum("share").over(Window.partitionBy("wording")))
        best_sectors = (
            lookup_join(words, self.weights, ["word"], "inner")
            .groupBy("wording", "sector", "prior", "cost_per_word")
            .agg(F.sum("evidence").alias("evidence"), F.sum("share").alias("share"))
            .withColumn(
                "cost",
                num_known_words * col("cost_per_word") - expr("prior + evidence"),
            )
            .groupBy("wording")
            .agg(expr("min(struct(cost, sector)).sector AS best_sector"))
        )
        prediction = coalesce("best_sector", lit(self.card["commonest_sector"]))
        scored = lookup_join(tokenized, best_sectors, ["wording"])
        return scored.select(
            *df.drop("text").columns, prediction.alias("predicted_sector")
        )

    def save(self, folder: Location, **test_metrics: float | None) -> None:
        """Save the model to a new folder and record its test metrics in the model card."""
        file_writer(self.weights).parquet(str(folder / "weights"))
        write_model_card(folder, self.card | test_metrics)

    @classmethod
    def load(cls, spark: SparkSession, path: PathLike) -> SectorModel:
        folder = Location.of(spark, path)
        card = read_model_card(folder)
        return cls(spark.read.parquet(str(folder / "weights")), card)


def _build_text_dataset(records: Records) -> DataFrame:
    notices = records.notices(KEY, "sector", "tender_title").selectExpr(
        f"'{TENDER_DETAILS.name}' AS table_name", KEY, "sector", "tender_title AS text"
    )
    awards = records.awards(KEY, "tender_description").selectExpr(
        f"'{AOC_DETAILS.name}' AS table_name", KEY, "tender_description AS text"
    )
    texts = union_all([notices, awards]).filter(col("text").rlike(r"\p{Alnum}"))
    split = when(isnull("sector"), "unlabelled").otherwise(split_name())
    return texts.select("table_name", KEY, split.alias("split_name"), "sector", "text")


def predict_sector(
    spark: SparkSession, source_dir: Source, model_path: PathLike | None = None
) -> DataFrame:
    """Train and save a `SectorModel`, then score every notice and award that has text."""
    texts = materialize(_build_text_dataset(Records(spark, source_dir)), "texts")
    model = SectorModel.train(texts.filter(TRAIN_FILTER))
    scored = materialize(model.score(texts), "sectors")
    (accuracy,) = (
        scored.filter(TEST_FILTER)
        .selectExpr("avg(int(predicted_sector <=> sector))")
        .first()
    )
    log.info("sector accuracy on held-out notices: %s", accuracy)
    model.save(
        output_location(spark, model_path, "sector-model"), test_accuracy=accuracy
    )
    return scored
