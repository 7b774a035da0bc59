"""Count co-occurrences of members and others in groups, without expanding large groups into pairs.

Joining members to others on the group produces a Cartesian product per group. For a framework
tender with thousands of officers and firms, that is far larger than the input. Instead, members of
the same large groups form a *circle*, whose co-occurrences are computed once for all of them. Only
a member's remaining groups are expanded, then joined to its circle's counts.

The more of a member's groups a circle covers, the fewer members share that circle. Groups are
therefore bucketed into power-of-two size classes, and each member includes them from the largest
down to the cutoff that saves the most work. The cutoff affects only performance, never the counts.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    desc,
    expr,
    least,
    md5,
)

from bidlake.functions.hashing import set_hash
from bidlake.operators.joins import lookup_join
from bidlake.operators.reuse import shared, union_all
from bidlake.sources.scratch import materialize

# A group is large if its `member` count and its `other` count both exceed this threshold.
LARGE_GROUP_THRESHOLD = 16


@dataclass(frozen=True)
class Cooccurrences:
    """A member meets another with the weight `own + in_circle`.

    Attributes:
        circles: `member` and `circle`, for the members that have one.
        of_circles: `circle`, `other` and `in_circle`.
        of_members: `member`, `other`, `own` and `in_circle`, for those met outside the circle.
    """

    circles: DataFrame
    of_circles: DataFrame
    of_members: DataFrame


def _assign_circles(large_group_memberships: DataFrame) -> DataFrame:
    """Return each `member` with its `circle` and the `lowest` size class that the circle covers."""
    size_classes = large_group_memberships.groupBy("member", "size_class").agg(
        set_hash("group").alias("groups"), F.sum("others").alias("others")
    )
    largest_first = Window.partitionBy("member").orderBy(desc("size_class"))
    candidates = size_classes.select(
        "member",
        col("size_class").alias("lowest"),
        md5(array_join(collect_list("groups").over(largest_first), ",")).alias(
            "circle"
        ),
        F.sum("others").over(largest_first).alias("work"),
    )
    candidates = shared(candidates, "member")
    with_counts = lookup_join(
        candidates, candidates.groupBy("circle").count(), ["circle"], "inner"
    )
    best = expr("max(struct(work - work / count AS saving, lowest, circle)) AS best")
    assignments = with_counts.filter("count > 1").groupBy("member").agg(best)
    return assignments.select("member", "best.circle", "best.lowest")


def compute_cooccurrences(
    members: DataFrame,
    others: DataFrame,
    large_group_threshold: int = LARGE_GROUP_THRESHOLD,
) -> Cooccurrences:
    """Sum co-occurrence weights of `members` (member, group) and `others` (other, group, weight).

    Both inputs must be unique on their ID and group, and are read several times.
    """
    grouped = union_all([members, others]).groupBy("group")
    group_sizes = grouped.agg(
        count("member").alias("members"), count("other").alias("others")
    )
    large_groups = group_sizes.filter(
        least("members", "others") > large_group_threshold
    ).selectExpr("group", "others", "floor(log2(members) + log2(others)) AS size_class")
    large_groups = materialize(large_groups, "crowded-groups")
    circles = materialize(
        _assign_circles(lookup_join(members, large_groups, ["group"], "inner")),
        "circles",
    )
    memberships = lookup_join(
        lookup_join(members, large_groups, ["group"]), circles, ["member"]
    )
    is_in_circle = expr("(size_class >= lowest) IS TRUE")

    circle_groups = (
        memberships.filter(is_in_circle).select("circle", "group").distinct()
    )
    circle_weights = lookup_join(others, circle_groups, ["group"], "inner").groupBy(
        "circle", "other"
    )
    circle_weights = materialize(
        circle_weights.agg(F.sum("weight").alias("in_circle")), "circle-meetings"
    )
    direct_pairs = lookup_join(
        memberships.filter(~is_in_circle), others, ["group"], "inner"
    )
    direct_weights = direct_pairs.groupBy("member", "circle", "other").agg(
        F.sum("weight").alias("own")
    )
    member_weights = lookup_join(
        direct_weights, circle_weights, ["circle", "other"]
    ).selectExpr("member", "other", "own", "coalesce(in_circle, 0) AS in_circle")
    return Cooccurrences(circles.drop("lowest"), circle_weights, member_weights)
