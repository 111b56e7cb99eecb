"""Exact searches for members that share several groups, without enumerating every pair in a large group.

The input is always a table of distinct ``(group, member)`` rows, such as baskets and products or time slots and
users. Candidates are pruned by prefix filtering, never by truncation: two members that share k groups must share one
outside the first member's k - 1 largest groups, so those groups are only needed to verify candidates.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    when,
    xxhash64,
)

from cartwake.operators.graphs import connected_components
from cartwake.operators.ranking import top_rows_per_group
from cartwake.operators.skew import (
    HotKeys,
    find_hot_keys,
    salted_join,
    with_group_totals,
)
from cartwake.session import get_shuffle_partitions
from cartwake.workspace import materialize, materialize_with_metrics

# Tuning constants that never affect results: the group size above which a lookup is cheaper than generating pairs,
# the number of members per tile side, and the signature count above which a pair search is cheaper.
LARGE_GROUP_SIZE = 32
TILE_SIDE = 256
MAX_SIGNATURES = 250


@dataclass(frozen=True)
class Memberships:
    """Materialized membership rows for groups with at least two members, each with its group's ``size``."""

    rows: DataFrame
    row_count: int
    has_crowds: bool

    @classmethod
    def of(cls, rows: DataFrame, hot_groups: HotKeys) -> Memberships:
        group_sizes = (
            rows.groupBy("group").agg(F.count("*").alias("size")).where(col("size") > 1)
        )
        materialized, metrics = materialize_with_metrics(
            salted_join(rows, group_sizes, hot_groups),
            rows=F.count("*"),
            crowded=count_if(col("size") > LARGE_GROUP_SIZE),
        )
        return cls(materialized, metrics["rows"], metrics["crowded"] > 0)

    @cached_property
    def hot_members(self) -> HotKeys:
        return find_hot_keys(self.rows, "member", row_count=self.row_count)


def meetings(seekers: DataFrame, others: DataFrame) -> DataFrame:
    """Pair each ``member`` of ``seekers`` with each member of ``others`` (as ``partner``) in the same group.

    Both inputs have ``group``, ``size`` and ``member``, and may have additional group-level columns. If they have a
    ``team`` column, pairs within the same non-null team are excluded. Each group's cross product is split into square
    tiles that are distributed across the cluster, so no task or row holds an entire group.
    """
    group_cols = [name for name in seekers.columns if name not in ("member", "team")]
    team = col("team") if "team" in seekers.columns else lit(None).cast("int")
    block_id = pmod(xxhash64("member"), ceil(col("size") / TILE_SIDE))

    def collect_blocks(rows: DataFrame, side: str) -> DataFrame:
        grouped = rows.groupBy(
            *group_cols, team.alias(f"{side}_team"), block_id.alias(f"{side}_block")
        )
        return grouped.agg(collect_list("member").alias(side))

    is_cross_team = coalesce(col("member_team") != col("partner_team"), lit(True))
    tiles = (
        collect_blocks(seekers, "member")
        .join(collect_blocks(others, "partner"), group_cols)
        .where(is_cross_team)
    )
    tile_keys = [
        "group",
        "member_team",
        "member_block",
        "partner_team",
        "partner_block",
    ]
    partitioned = tiles.repartition(
        get_shuffle_partitions(seekers.sparkSession), *tile_keys
    )
    exploded = partitioned.select(
        *group_cols, explode("member").alias("member"), "partner"
    )
    return exploded.withColumn("partner", explode("partner"))


def pairs_sharing_groups(memberships: Memberships, min_shared: int) -> DataFrame:
    """Return pairs ``member < partner`` whose total common group ``weight`` (``shared``) is at least ``min_shared``."""
    return _count_shared_groups(
        memberships,
        memberships.rows,
        memberships.rows,
        col("member") < col("partner"),
        min_shared,
    )


def _count_shared_groups(
    memberships: Memberships,
    seekers: DataFrame,
    others: DataFrame,
    wanted: Column,
    min_shared: int,
) -> DataFrame:
    """Sum shared group weights for the pairs matching ``wanted``, keeping those that reach ``min_shared``.

    The largest groups of each member in ``seekers`` are skipped during candidate generation and looked up afterwards.
    """

    def sum_pair_weights(pairs: DataFrame) -> DataFrame:
        return pairs.groupBy("member", "partner").agg(F.sum("weight").alias("weight"))

    if memberships.has_crowds:
        deferred = _select_largest_groups(seekers, budget=min_shared - 1)
        prefix = seekers.join(deferred, ["group", "member"], "left_anti")
        counts = materialize(sum_pair_weights(meetings(prefix, others).where(wanted)))
        lookups = salted_join(counts.drop("weight"), deferred, memberships.hot_members)
        large_groups = others.where(col("size") > LARGE_GROUP_SIZE).withColumnRenamed(
            "member", "partner"
        )
        matched = lookups.join(large_groups, ["group", "partner"], "left_semi")
        counts = sum_pair_weights(counts.unionByName(matched.drop("group")))
    else:
        counts = sum_pair_weights(meetings(seekers, others).where(wanted))
    return counts.where(col("weight") >= min_shared).withColumnRenamed(
        "weight", "shared"
    )


def _select_largest_groups(rows: DataFrame, budget: int) -> DataFrame:
    """Return each member's largest groups above ``LARGE_GROUP_SIZE``, up to a cumulative weight of ``budget``."""
    ranked = top_rows_per_group(
        rows.where(col("size") > LARGE_GROUP_SIZE),
        ["member"],
        [desc("size"), "group"],
        budget,
    )
    cumulative_weight = F.sum("weight").over(
        Window.partitionBy("member").orderBy("rank")
    )
    within_budget = ranked.withColumn("spent", cumulative_weight).where(
        col("spent") <= budget
    )
    return materialize(within_budget.select("member", "group", "weight"))


def components_sharing_groups(
    rows: DataFrame, hot_groups: HotKeys, min_shared: int
) -> DataFrame:
    """Return the connected components (``node, component``) of members sharing at least ``min_shared`` groups.

    Two members are linked if and only if they share a *signature*: a combination of ``min_shared`` of their groups.
    A star graph per signature gives the same connectivity as all pairs. High-degree members (``is_busy``) would have
    too many signatures, so theirs are built from their largest groups only. Their remaining edges come from a pair
    search that can skip members already in the same component (``team``).
    """
    memberships = Memberships.of(rows.withColumn("weight", lit(1)), hot_groups)
    max_groups = next(
        n for n in count(min_shared) if math.comb(n + 1, min_shared) > MAX_SIGNATURES
    )
    ranked = top_rows_per_group(
        memberships.rows, ["member"], [desc("size"), "group"], max_groups + 1
    )
    members, metrics = materialize_with_metrics(
        ranked.groupBy("member")
        .agg(
            sort_array(
                collect_list(when(col("rank") <= max_groups, col("group")))
            ).alias("groups"),
            (F.count("*") > max_groups).alias("is_busy"),
        )
        .where(size("groups") >= min_shared),
        members=F.count("*"),
        busy=count_if("is_busy"),
    )
    # Force a sort-merge join: the planner's size estimate ignores the explode fan-out and could trigger a broadcast.
    signatures = _explode_signatures(members, min_shared).hint("merge")
    min_member = F.min("member").alias("first")
    edges = with_group_totals(
        signatures, "signature", min_member, row_count=metrics["members"]
    ).drop("signature")
    if metrics["busy"]:
        members = members.drop("groups")
        if memberships.has_crowds:
            edges = connected_components(edges).toDF("member", "team")
            members = members.join(edges, "member", "left")
        eligible = salted_join(memberships.rows, members, memberships.hot_members)
        join_sides = eligible.where("is_busy").drop("is_busy"), eligible.drop("is_busy")
        extra_edges = _count_shared_groups(
            memberships, *join_sides, col("member") != col("partner"), min_shared
        )
        edges = edges.union(extra_edges.drop("shared"))
    return connected_components(edges)


def _explode_signatures(members: DataFrame, length: int) -> DataFrame:
    """Return one row per member and combination of ``length`` elements from its sorted ``groups``."""
    partitioned = members.repartition(
        get_shuffle_partitions(members.sparkSession), "member"
    )
    signatures = partitioned.withColumn("signature", F.slice("groups", 1, 0))
    for _ in range(length):
        signatures = signatures.select(
            "member",
            "signature",
            "groups",
            posexplode("groups").alias("place", "group"),
        ).select(
            "member",
            array_append("signature", col("group")).alias("signature"),
            F.slice("groups", col("place") + 2, size("groups")).alias("groups"),
        )
    return signatures.drop("groups")
