"""Test the generic operators against brute-force results on skewed data."""

from __future__ import annotations

import itertools
import random
import statistics
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from bidlake.operators.circles import compute_cooccurrences
from bidlake.operators.joins import as_of_join, lookup_join, lookup_join_non_null
from bidlake.operators.ordering import OrderedGroups, exact_medians
from bidlake.operators.sampling import bottom_k_sample
from tests.builders import make_df


@pytest.fixture
def groups() -> dict[str | None, list[tuple[int, str | None]]]:
    """Return ordered (step, colour) pairs per group. Runs in 'hot' span entire partitions."""
    rng = random.Random(5)
    colours = {
        "hot": ["red"] * 260 + rng.choices(["red", "blue", None], k=150) + [None] * 190,
        None: rng.choices(["red", None], k=40),
        **{f"g{n}": rng.choices(["red", "blue"], k=n) for n in range(1, 9)},
    }
    return {group: list(enumerate(values)) for group, values in colours.items()}


@pytest.fixture
def ordered(spark, configure, groups) -> OrderedGroups:
    configure({"spark.sql.shuffle.partitions": "9"})
    rows = [
        (group, step, colour, 1)
        for group, steps in groups.items()
        for step, colour in steps
    ]
    df = make_df(spark, rows, "name string, step int, colour string, n bigint")
    return OrderedGroups.of(df, ["name"], ["step"])


def test_row_numbers_continue_across_partitions(ordered, groups):
    numbered_df = ordered.numbered(carry=["colour"]).withColumn(
        "task", spark_partition_id()
    )
    rows = numbered_df.collect()
    assert len(rows) == sum(map(len, groups.values()))
    for row in rows:
        steps = [None, *groups[row.name], None]
        assert (row.position, row.group_size) == (row.step + 1, len(steps) - 2)
        assert (row.previous, row.following) == (steps[row.step], steps[row.step + 2])
    assert max(Counter(row.task for row in rows).values()) < len(groups["hot"]) / 4


def test_runs_are_merged_across_partitions(ordered, groups):
    expected = Counter()
    for group, steps in groups.items():
        for colour, run in itertools.groupby(steps, key=lambda step: step[1]):
            run_steps = list(run)
            expected[group, colour, run_steps[0][0], len(run_steps)] += 1
    runs_df = ordered.runs(["colour"], {"n": F.sum}).rows.select(
        "name", "colour", "step", "n"
    )
    assert Counter(map(tuple, runs_df.collect())) == expected


def test_exact_medians_returns_lower_median(spark):
    rng = random.Random(8)
    values = {"hot": [rng.random() for _ in range(500)], "ties": [1.0] * 9 + [2.0] * 9}
    values |= {
        f"g{n}": [float(rng.randint(0, 5)) for _ in range(n)] for n in range(1, 8)
    }
    df = make_df(
        spark, [(k, v) for k in values for v in values[k]], "name string, value double"
    )
    actual = {
        name: stats for name, *stats in exact_medians(df, ["name"], "value").collect()
    }
    assert actual == {k: [len(v), statistics.median_low(v)] for k, v in values.items()}


def test_lookup_join_on_aggregate_splits_skewed_key(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    df = spark.range(0, 90_000, 1, 12).withColumn("load", expr("md5(string(id))"))
    df = df.withColumn("key", expr("IF(id % 3 = 0, 0, id)"))
    joined_df = lookup_join(df, df.groupBy("key").count(), ["key"])
    partition_ids = (
        joined_df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pylist()
    )
    assert len(partition_ids) == 90_000
    assert max(Counter(partition_ids).values()) < 9_000


def test_as_of_join_matches_latest_event_on_or_before_day(spark):
    rng = random.Random(2)
    keys = ["hot", "hot", "a", "b", None]
    days = [None, *range(10)]
    rows = [(n, rng.choice(keys), rng.choice(days)) for n in range(120)]
    events = [(rng.choice(keys), rng.choice(days), n) for n in range(25)]
    joined_df = as_of_join(
        make_df(spark, rows, "id int, key string, day int"),
        make_df(spark, events, "key string, day int, n int").selectExpr(
            "key", "day", "struct(day, n) AS event"
        ),
        ["key"],
        "day",
        "event",
    )

    def get_latest_event(key, day):
        matches = [
            (d, n)
            for k, d, n in events
            if None not in (k, d, day) and k == key and d <= day
        ]
        return max(matches, default=None)

    expected = [(n, get_latest_event(key, day)) for n, key, day in rows]
    assert sorted(joined_df.select("id", "event").collect()) == expected


@pytest.mark.parametrize("size", [400, 1600])
def test_cooccurrence_row_count_scales_linearly_for_large_groups(spark, size):
    def make_memberships(id_column: str):
        group_expr = "explode(array(-1, IF(id > 0, -2, -3), id DIV 20)) AS group"
        return spark.range(size).selectExpr(f"id AS {id_column}", group_expr)

    result = compute_cooccurrences(
        make_memberships("member"),
        make_memberships("other").withColumn("weight", lit(1)),
    )
    assert result.of_circles.count() + result.of_members.count() <= 23 * size
    shared_weights_df = result.circles.filter("member = 1").join(
        result.of_circles, "circle"
    )
    weights = dict(shared_weights_df.select("other", "in_circle").collect())
    weights |= (
        result.of_members.filter("member = 1")
        .selectExpr("other", "own + in_circle")
        .collect()
    )
    assert weights == {other: 3 if 0 < other < 20 else 2 for other in range(size)}


def test_null_join_keys_are_unmatched_and_spread_across_partitions(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = spark.range(400).selectExpr("id", "IF(id = 0, 'a', NULL) AS key")
    joined_df = lookup_join_non_null(
        df, make_df(spark, [("a", 1), (None, 2)], "key string, n int"), ["key"]
    )
    assert dict(joined_df.groupBy("n").count().collect()) == {1: 1, None: 399}
    assert (
        max(
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 200
    )


@pytest.mark.parametrize("size", [0, 3, 500])
def test_bottom_k_sample_is_deterministic_across_files(spark, tmp_path, size):
    spark.range(0, 200, 1, 10).write.parquet(str(tmp_path / "rows"))
    df = spark.read.parquet(str(tmp_path / "rows")).filter("id > 0")
    sample_df = bottom_k_sample(df, col("id") * 37 % 100, size, "id")
    expected = sorted(range(1, 200), key=lambda n: (n * 37 % 100, n))[:size]
    assert sorted(row.id for row in sample_df.collect()) == sorted(expected)
