"""Tests for model accuracy on the test split and for saved model artifacts."""

from __future__ import annotations

import hashlib
import json
import math
import random
from datetime import date, timedelta

import numpy as np
import pytest

from bidlake.models.anomalies import TRAITS, award_anomaly_ranking
from bidlake.models.contract_value import ContractValueModel, estimate_contract_value
from bidlake.models.peer_groups import FEATURES, cluster_buyers
from bidlake.models.sector import SectorModel, predict_sector
from bidlake.models.single_bid import SingleBidModel, predict_single_bid
from bidlake.plans.records import Records
from tests.builders import award, make_df, notice, portal_time, write_scrape


def card(model_dir) -> dict:
    return json.loads((model_dir / "card.json").read_text())


def test_sector_model_meets_accuracy_threshold(spark, sample_scrape, tmp_path):
    predictions = predict_sector(spark, sample_scrape, tmp_path).toPandas()
    train, test = (
        predictions[predictions.split_name == name] for name in ("train", "test")
    )
    accuracy = (test.sector == test.predicted_sector).mean()
    assert accuracy >= 0.7
    assert card(tmp_path)["test_accuracy"] == pytest.approx(accuracy)
    assert set(predictions.predicted_sector) <= set(train.sector)

    titles = enumerate(["Repair of roof slab", " REPAIR of roof-slab!", "42"])
    titles_df = make_df(spark, titles, "n int, text string")
    original, variant, numeric = sorted(
        SectorModel.load(spark, tmp_path).score(titles_df).collect()
    )
    assert original.predicted_sector == variant.predicted_sector == "Civil Works"
    assert numeric.predicted_sector in set(train.sector)


def test_sector_model_supports_high_cardinality_labels(spark, tmp_path):
    notices = [
        notice(
            f"k{n}",
            tender_title=f"Supply of item{n % 340}",
            product_category=f"s{n % 340}",
        )
        for n in range(3400)
    ]
    rows = predict_sector(
        spark, write_scrape(tmp_path, tender_details=notices)
    ).collect()
    assert len(rows) == 3400 and all(row.predicted_sector == row.sector for row in rows)


def test_single_bid_model_meets_auc_threshold(spark, sample_scrape, tmp_path):
    predictions = predict_single_bid(spark, sample_scrape, tmp_path).toPandas()
    test = predictions[predictions.split_name == "test"]
    single_bid_risk = test.risk[test.single_bid]
    multi_bid_risk = test.risk[~test.single_bid]
    margins = np.subtract.outer(single_bid_risk.values, multi_bid_risk.values)
    auc = (np.sign(margins).mean() + 1) / 2
    assert auc >= 0.7 and predictions.risk.between(0, 1).all()
    assert card(tmp_path)["test_area_under_roc"] == pytest.approx(auc, abs=0.001)

    awards_df = Records(spark, sample_scrape).awards(
        "internal_id", *SingleBidModel.inputs
    )
    rescored = (
        SingleBidModel.load(spark, tmp_path)
        .score(awards_df)
        .toPandas()
        .set_index("internal_id")
    )
    assert rescored.risk[predictions.internal_id].values == pytest.approx(
        predictions.risk.values
    )


def test_contract_value_model_beats_median_baseline(spark, sample_scrape, tmp_path):
    predictions = estimate_contract_value(spark, sample_scrape, tmp_path).toPandas()
    train, test = (
        predictions[predictions.split_name == name] for name in ("train", "test")
    )
    error = np.log(test.award_value / test.expected_value).abs().median()
    baseline_error = (
        np.log(test.award_value / train.award_value.median()).abs().median()
    )
    assert error <= 0.85 * baseline_error
    assert (
        np.isfinite(predictions.expected_value) & (predictions.expected_value > 0)
    ).all()
    assert card(tmp_path)["test_error"] == pytest.approx(error, rel=0.02)
    assert card(tmp_path)["test_error_of_constant_guess"] == pytest.approx(
        baseline_error, rel=0.02
    )

    awards_df = Records(spark, sample_scrape).awards(
        "internal_id", *ContractValueModel.inputs
    )
    rescored = ContractValueModel.load(spark, tmp_path).score(awards_df).toPandas()
    rescored_values = rescored.set_index("internal_id").expected_value[
        predictions.internal_id
    ]
    assert rescored_values.values == pytest.approx(predictions.expected_value.values)


def test_held_out_rows_do_not_leak_into_training(spark, tmp_path):
    keys = [f"k{n}" for n in range(60)]
    held_out = {key: hashlib.md5(key.encode()).hexdigest() < "3" for key in keys}
    source = write_scrape(
        tmp_path,
        aoc_details=[
            (
                award(key, num_bids_received=1, contract_value="9" * 400)
                if is_test
                else award(key, num_bids_received=4, contract_value=50)
            )
            for key, is_test in held_out.items()
        ],
        tender_details=[
            notice(
                key,
                tender_title="rare" if is_test else "usual",
                product_category=str(is_test),
            )
            for key, is_test in held_out.items()
        ],
    )
    assert {
        row.predicted_sector for row in predict_sector(spark, source).collect()
    } == {"False"}
    assert max(row.risk for row in predict_single_bid(spark, source).collect()) < 0.05
    for row in estimate_contract_value(spark, source).collect():
        assert row.expected_value == pytest.approx(50)


def test_models_score_rows_with_empty_training_set(spark, tmp_path):
    record = award(
        "a", num_bids_received=2, contract_value=5, tender_description="roof"
    )
    source = write_scrape(tmp_path, aoc_details=[record])
    assert predict_sector(spark, source).first().predicted_sector is None
    assert predict_single_bid(spark, source).first()[1:] == ("test", False, 0.5)
    assert estimate_contract_value(spark, source).first().expected_value > 0
    assert cluster_buyers(spark, source).isEmpty()


def test_buyer_clusters_explain_most_variance(spark, sample_scrape, tmp_path):
    buyers = cluster_buyers(spark, sample_scrape, tmp_path / "clusters").toPandas()
    features = buyers[list(FEATURES)]
    clusters = buyers.groupby("cluster_id")[list(FEATURES)]
    within_cluster_sse = ((features - clusters.transform("mean")) ** 2).values.sum()
    assert within_cluster_sse <= ((features - features.mean()) ** 2).values.sum() / 2
    centroids = (
        spark.read.parquet(str(tmp_path / "clusters")).sort("cluster_id").toPandas()
    )
    assert list(centroids.cluster_id) == [0, 1, 2, 3]
    assert list(centroids.buyers) == list(clusters.size())
    assert centroids[list(FEATURES)].values == pytest.approx(clusters.mean().values)


def test_award_anomalous_on_all_features_ranks_first(spark, tmp_path):
    rng = random.Random(9)
    awards = [{"internal_id": "blank"}]
    notices = []

    def add_tender(
        key: str, value: int, bids: int, bidding_days: int, decision_days: int
    ) -> None:
        closing_date = date(2021, 6, 1)
        notices.append(
            notice(
                key,
                tender_id=key,
                epublished_date=portal_time(closing_date - timedelta(bidding_days)),
                bid_submission_end_date=portal_time(closing_date),
            )
        )
        awards.append(
            award(
                key,
                tender_id=key,
                organisation_name="Roads Office",
                selected_bidders=f"Firm {key}",
                contract_value=value,
                num_bids_received=bids,
                contract_date=portal_time(closing_date + timedelta(decision_days)),
            )
        )

    for n in range(98):
        add_tender(f"usual{n}", rng.randint(1030, 1200), 5, rng.choice([21, 30]), 40)
    add_tender("dear", 10**6, 5, 30, 40)
    add_tender("rigged", 10**6, 1, 1, -3)

    source = write_scrape(tmp_path, aoc_details=awards, tender_details=notices)
    ranking = sorted(award_anomaly_ranking(spark, source).collect())
    assert [row.anomaly_rank for row in ranking] == list(range(1, 102))
    assert ranking == sorted(
        ranking, key=lambda row: (-row.anomaly_score, row.internal_id)
    )
    assert [row.internal_id for row in ranking[:2]] == ["rigged", "dear"]
    assert ranking[0].anomaly_score == pytest.approx(math.log(50) + 3 * math.log(100))
    assert ranking[1].main_reason == "price"
    for row in ranking:
        component_sum = sum(row[f"{feature}_surprise"] for feature in TRAITS)
        assert row.anomaly_score == pytest.approx(component_sum, abs=1e-6)
    blank_row = next(row for row in ranking if row.internal_id == "blank")
    assert (blank_row.anomaly_score, blank_row.main_reason) == (0, None)
