"""Network analysis of firms and buyers: shared-address groups and PageRank centrality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from bidlake.operators.graphs import connected_components, link_by, page_rank
from bidlake.operators.joins import lookup_join
from bidlake.operators.reuse import shared
from bidlake.plans.records import Records, Source
from bidlake.sources.scratch import materialize

# Anything shorter is a placeholder such as 'NA' or 'NOT GIVEN'.
MIN_ADDRESS_LENGTH = 10


def linked_bidder_groups(spark: SparkSession, source_dir: Source) -> DataFrame:
    """Group firms that share addresses, directly or transitively, and may not be real competitors.

    Only single-winner awards are used, since a joint award's address could belong to any winner.
    """
    awards = Records(spark, source_dir).awards("sole_winner", "winner_address")
    winner_addresses = awards.filter("sole_winner IS NOT NULL").selectExpr(
        "sole_winner AS winner",
        f"IF(length(winner_address) >= {MIN_ADDRESS_LENGTH}, winner_address, NULL) AS address",
    )
    winner_addresses = materialize(
        winner_addresses.groupBy("winner", "address").count(), "addresses"
    )
    components = connected_components(
        link_by(winner_addresses.dropna(), "winner", ["address"])
    )
    firms = winner_addresses.groupBy("winner").agg(F.sum("count").alias("awards"))
    members = shared(
        components.toDF("winner", "group_id").join(firms, "winner"), "winner"
    )
    groups = members.groupBy("group_id").agg(
        count("*").alias("group_size"), F.sum("awards").alias("group_awards")
    )
    return lookup_join(members, groups, ["group_id"]).select(
        "winner", "group_id", "group_size", "awards", "group_awards"
    )


def buyer_bidder_rank(
    spark: SparkSession, source_dir: Source, steps: int = 10, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank on the buyer-firm graph, weighted by award count, to prioritize audits."""
    wins = Records(spark, source_dir).wins("buyer").dropna()
    award_counts = wins.groupBy("buyer", "winner").count()
    edges = award_counts.selectExpr(
        "struct('buyer' AS node_kind, buyer AS node_name) AS buyer",
        "struct('winner' AS node_kind, winner AS node_name) AS winner",
        "count",
    )
    return page_rank(edges, steps, damping).select("node.*", "degree", "score")
