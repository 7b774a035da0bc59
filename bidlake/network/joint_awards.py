"""Find firms that repeatedly win together. Firms that share at least two awards are partners.

Enumerating every pair of firms in an award is quadratic in its number of winners. Three exact
optimizations avoid that. Awards with the same winners are grouped into one *team*. Firms with only
one joint award cannot have a partner and are filtered out. Partners from large teams are stored in
shared adjacency lists, computed by `operators.circles`, and are never materialized as edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from bidlake.operators.circles import LARGE_GROUP_THRESHOLD, compute_cooccurrences
from bidlake.operators.graphs import NeighbourGraph, k_core
from bidlake.operators.joins import lookup_join
from bidlake.plans.records import Records, Source
from bidlake.sources.scratch import materialize


def _firm_memberships(records: Records) -> DataFrame:
    """Return one row per `winner` and `team`, with the team's `awards` count."""
    joint_awards = records.awards("winners").filter("size(winners) > 1")
    teams = joint_awards.groupBy("winners").agg(
        count("*").alias("awards"), expr("unhex(md5(array_join(winners, ','))) AS team")
    )
    return teams.selectExpr("explode(winners) AS winner", "team", "awards")


def _build_partner_graph(
    memberships: DataFrame, large_group_threshold: int
) -> NeighbourGraph:
    members = memberships.selectExpr("winner AS member", "team AS group")
    others = memberships.selectExpr(
        "winner AS other", "team AS group", "awards AS weight"
    )
    cooccurrences = compute_cooccurrences(members, others, large_group_threshold)
    direct_edges = cooccurrences.of_members.filter(
        "member <> other AND in_circle < 2 AND own + in_circle >= 2"
    )
    return NeighbourGraph(
        own=materialize(
            direct_edges.selectExpr("member AS node", "other AS neighbour"), "partners"
        ),
        circles=cooccurrences.circles.withColumnRenamed("member", "node"),
        shared=cooccurrences.of_circles.filter("in_circle >= 2").selectExpr(
            "circle", "other AS neighbour"
        ),
    )


def joint_award_cores(
    spark: SparkSession,
    source_dir: Source,
    k: int = 3,
    crowd: int = LARGE_GROUP_THRESHOLD,
) -> DataFrame:
    """Return the k-core: the firms left after iteratively pruning those with under `k` partners.

    `crowd` affects only the query plan: teams up to that size are expanded into pairs.
    """
    memberships = materialize(
        _firm_memberships(Records(spark, source_dir)), "firm-seats"
    )
    firms = memberships.groupBy("winner").agg(F.sum("awards").alias("joint_awards"))
    repeat_winners = lookup_join(
        memberships, firms.filter("joint_awards > 1"), ["winner"], "left_semi"
    )
    core = k_core(
        _build_partner_graph(materialize(repeat_winners, "repeated-seats"), crowd), k
    )
    return core.toDF("winner", "partners", "core_partners").join(firms, "winner")
