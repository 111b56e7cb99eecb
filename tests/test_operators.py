"""Test the skew-resistant operators against brute-force reference implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from cartwake.operators import pairs, skew
from cartwake.operators.closure import compute_expected_visits
from cartwake.operators.communities import find_communities
from cartwake.operators.fixed_point import solve_fixed_point
from cartwake.operators.graphs import breadth_first_search, connected_components
from cartwake.operators.ordered import OrderedGroups, number_rows
from cartwake.operators.pairs import (
    Memberships,
    components_sharing_groups,
    pairs_sharing_groups,
)
from cartwake.operators.similarity import find_similar_sets
from cartwake.operators.skew import find_hot_keys, repeat_rows, salted_join
from cartwake.operators.subsequences import compress_sequence
from tests.support import assert_rows, to_sorted_tuples, make_df


def generate_skewed_rows(seed: int = 0) -> list[tuple]:
    """Generate (key, time, value) rows with two hot keys (one null), ties and many duplicates of one row."""
    rng = random.Random(seed)
    keys = ["hot"] * 8 + [None] * 3 + list("abcdefghi")
    return [
        (rng.choice(keys), rng.randrange(25), rng.randrange(3)) for _ in range(160)
    ] + [("hot", 7, 1)] * 80


def group_rows_by_key(rows: list[tuple]) -> dict:
    groups = defaultdict(list)
    for key, *rest in rows:
        groups[key].append(tuple(rest))
    return {key: sorted(members) for key, members in groups.items()}


def find_subsequences(items: list[int], max_length: int) -> set[tuple]:
    subsequences = {()}
    for item in items:
        subsequences |= {
            (*prefix, item) for prefix in subsequences if len(prefix) < max_length
        }
    return subsequences


def find_connected_components(edges) -> dict:
    """Map each node to the smallest node in its connected component, omitting single-node components."""
    components: dict = {}
    for edge in edges:
        merged = set(edge).union(*(components.get(node, ()) for node in edge))
        components |= dict.fromkeys(merged, merged)
    return {
        node: min(component)
        for node, component in components.items()
        if len(component) > 1
    }


def test_find_hot_keys_flags_only_frequent_keys(spark):
    df = spark.range(300_000).select(
        when(col("id") % 3 == 0, -1).otherwise(col("id") % 50).alias("key")
    )
    assert_rows(df.where(find_hot_keys(df, "key").suspected()).distinct(), [(-1,)])


def test_salt_count_scales_with_key_frequency(spark, large_scale, configure):
    configure("spark.sql.shuffle.partitions", 50)
    row_counts = {"cold": 11, "warm": 12, "hot": 40, "boiling": 1_000}
    df = make_df(
        spark,
        "key string",
        [(key,) for key, row_count in row_counts.items() for _ in range(row_count)],
    )
    salts_df = df.select("key", find_hot_keys(df, "key").salts()).distinct()
    assert_rows(salts_df, [("cold", 1), ("warm", 4), ("hot", 16), ("boiling", 50)])


@pytest.mark.parametrize("listed_keys", [1, 100])
def test_lead_and_running_aggregates_cross_slice_boundaries(
    spark, large_scale, monkeypatch, listed_keys
):
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", listed_keys)
    rows = generate_skewed_rows()
    groups = OrderedGroups.of(
        make_df(spark, "key string, time long, value long", rows),
        ["key"],
        ["time", "value"],
        3,
    )
    groups = groups.running_sum("count", "weight").running_min(
        "least", col("value") - col("time") % 7
    )
    result_df = groups.lead(next=("value", 1), third=("time", 3)).unfolded()
    expected = []
    for key, members in group_rows_by_key(rows).items():
        padded = members + [(None, None)] * 3
        for i, (time, value) in enumerate(members):
            running_min = min(value - time % 7 for time, value in members[: i + 1])
            expected.append(
                (
                    key,
                    i + 1,
                    time,
                    value,
                    running_min,
                    padded[i + 1][1],
                    padded[i + 3][0],
                )
            )
    row_number = col("count") - col("weight") + col("copy")
    assert_rows(
        result_df.select("key", row_number, "time", "value", "least", "next", "third"),
        expected,
    )


def test_hot_group_is_sliced_evenly_despite_skewed_times(spark, large_scale):
    skewed_df = spark.range(8_000).withColumns(
        {"key": lit("hot"), "time": (col("id") / 7_900).cast("long")}
    )
    slice_sizes_df = (
        OrderedGroups.of(skewed_df, ["key"], ["time"]).sliced.groupBy("_slice").count()
    )
    assert max(size for _, size in to_sorted_tuples(slice_sizes_df)) < 2_000


def test_lead_rejects_offset_beyond_lookahead(spark):
    with pytest.raises(ValueError, match="1 rows ahead"):
        OrderedGroups.of(spark.range(3), [], ["id"], lookahead=1).lead(later=("id", 2))


def test_number_rows_without_partition_keys(spark, large_scale):
    assert_rows(
        number_rows(spark.range(0, 500, 5), [], ["id"], "place"),
        [(5 * n, n + 1) for n in range(100)],
    )


@pytest.mark.parametrize("span", [1, 2, 4])
def test_compress_sequence_preserves_subsequences_up_to_span(spark, large_scale, span):
    rows = generate_skewed_rows(span) + [("hot", 12, 9), ("hot", 3, 8), ("hot", 3, 8)]
    events_df = make_df(spark, "key string, time long, value long", rows)
    groups = OrderedGroups.of(events_df, ["key"], ["time", "value"], lookahead=span - 1)
    compressed = dict(
        groups.to_lists(
            "value", "items", lambda items: compress_sequence(items, span)
        ).collect()
    )
    for key, members in group_rows_by_key(rows).items():
        assert find_subsequences(compressed[key], span) == find_subsequences(
            [value for _, value in members], span
        )
    assert len(compressed["hot"]) < 60


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, large_scale, how):
    fact_df = make_df(
        spark, "key string, time long, value long", generate_skewed_rows()
    )
    dim_df = make_df(
        spark,
        "key string, name string",
        [("hot", "x"), ("hot", "y"), ("a", "z"), ("unused", "w")],
    )
    assert_rows(
        salted_join(fact_df, dim_df, find_hot_keys(fact_df, "key"), how),
        to_sorted_tuples(fact_df.join(dim_df, "key", how)),
    )


def test_repeat_rows_spreads_large_counts_across_partitions(spark, large_scale):
    repeated_df = repeat_rows(
        make_df(spark, "name string, times long", [("a", 1), ("b", 12), ("c", 500)]),
        "times",
        "copy",
    )
    assert_rows(
        repeated_df,
        [
            (name, n, i + 1)
            for name, n in [("a", 1), ("b", 12), ("c", 500)]
            for i in range(n)
        ],
    )
    assert (
        repeated_df.where("name = 'c'").select(spark_partition_id()).distinct().count()
        > 4
    )


def test_connected_components_with_long_chain_hub_and_random_edges(spark, configure):
    configure(skew.HOT_ROWS_SETTING, 100)
    rng = random.Random(0)
    chain = rng.sample(range(300), 300)
    edges = (
        list(zip(chain, chain[1:]))
        + [(1100, node) for node in range(1000, 1250)]
        + [(5000, 5000)]
    )
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)
    ]
    assert_rows(
        connected_components(make_df(spark, "one long, other long", edges)),
        find_connected_components(edges).items(),
    )


def test_bfs_prefers_smallest_predecessor(spark):
    edges_df = make_df(
        spark,
        "source long, target long",
        [(1, 5), (1, 3), (5, 4), (3, 4), (4, 1), (4, 2), (9, 1)],
    )
    visited_df = breadth_first_search(edges_df, make_df(spark, "node long", [(1,)]))
    assert_rows(visited_df, [(1, 0, None), (3, 1, 1), (5, 1, 1), (4, 2, 3), (2, 3, 4)])


@pytest.mark.parametrize("length", [6, 20])
def test_bfs_has_no_depth_limit(spark, large_scale, length):
    chain = [(node, node + 1) for node in range(length)]
    star = [(0, leaf) for leaf in range(100, 130)]
    visited_df = breadth_first_search(
        make_df(spark, "source long, target long", chain + star),
        make_df(spark, "node long", [(0,)]),
    )
    assert_rows(
        visited_df,
        [
            (0, 0, None),
            *((target, source + 1, source) for source, target in chain + star),
        ],
    )


def test_fixed_point_matches_direct_linear_solve(spark):
    rng = np.random.default_rng(0)
    transitions = rng.random((20, 20)) * (rng.random((20, 20)) < 0.4)
    transitions[:15, 15:] = 0
    # Row sums are so close to 1 that naive iteration would need about 100,000 steps to converge.
    transitions *= 0.9999 / transitions.sum(axis=1, keepdims=True)
    edges = [
        (int(source), int(target), float(transitions[source, target]))
        for source, target in zip(*transitions.nonzero())
    ]
    solution_df = solve_fixed_point(
        make_df(spark, "source long, target long, share double", edges),
        make_df(
            spark,
            "system string, node long, value double",
            [("a", 0, 1.0), ("b", 19, 2.0)],
        ),
    )
    inverse = np.linalg.inv(np.eye(20) - transitions)
    expected = [("a", node, inverse[0, node]) for node in range(15)]
    expected += [
        ("b", node, 2 * value) for node, value in enumerate(inverse[19]) if value > 1e-9
    ]
    assert_rows(solution_df, expected, tolerance=1e-5)


@pytest.mark.parametrize("side", [6, 64])
def test_expected_visits_match_matrix_inverse_for_any_tile_size(spark, side):
    rng = np.random.default_rng(1)
    transitions = rng.random((20, 20)) * (rng.random((20, 20)) < 0.4)
    transitions[:12, 12:] = 0
    transitions *= 0.9999 / transitions.sum(axis=1, keepdims=True)
    edges = [
        (int(source), int(target), float(transitions[source, target]))
        for source, target in zip(*transitions.nonzero())
    ]
    visits_df = compute_expected_visits(
        spark.range(21),
        make_df(spark, "source long, target long, share double", edges),
        side,
    )
    inverse = np.linalg.inv(np.eye(21) - np.pad(transitions, (0, 1)))
    expected = [
        (*pair, value) for pair, value in np.ndenumerate(inverse) if value > 1e-9
    ]
    assert_rows(visits_df.where("visits > 1e-9"), expected, tolerance=1e-8)


def test_hot_key_threshold_increases_to_respect_max_listed_keys(
    spark, large_scale, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_LISTED_KEYS", 10)
    df = spark.range(9_000).select(
        when(col("id") < 3_000, -1).otherwise(col("id") % 100).alias("key")
    )
    assert_rows(df.where(find_hot_keys(df, "key").suspected()).distinct(), [(-1,)])


def compute_cooccurrence_weights(groups: dict[int, tuple[int, list[int]]]) -> Counter:
    pair_weights = Counter()
    for weight, members in groups.values():
        pair_weights.update(dict.fromkeys(combinations(sorted(members), 2), weight))
    return pair_weights


def create_membership_tables(spark, groups: dict[int, tuple[int, list[int]]]) -> tuple:
    """Return the membership DataFrame and its hot group keys."""
    rows = [
        (group, member, weight)
        for group, (weight, members) in groups.items()
        for member in members
    ]
    df = make_df(spark, "group long, member long, weight long", rows)
    return df, find_hot_keys(df, "group")


def generate_random_groups(seed: int) -> dict[int, tuple[int, list[int]]]:
    rng = random.Random(seed)
    sizes = [1, 2, 3, 4] * 30 + [40, 50, 60, 70, 140]
    return {
        group: (rng.choice([1, 1, 1, 2]), rng.sample(range(150), size))
        for group, size in enumerate(sizes)
    }


@pytest.mark.parametrize("min_shared", [1, 3])
def test_pair_counts_are_exact_for_large_groups(
    spark, large_scale, monkeypatch, min_shared
):
    monkeypatch.setattr(pairs, "TILE_SIDE", 16)
    groups = generate_random_groups(min_shared)
    expected = [
        (*pair, weight)
        for pair, weight in compute_cooccurrence_weights(groups).items()
        if weight >= min_shared
    ]
    assert_rows(
        pairs_sharing_groups(
            Memberships.of(*create_membership_tables(spark, groups)), min_shared
        ),
        expected,
    )


@pytest.mark.parametrize(("max_signatures", "crowds"), [(250, 4), (1, 4), (1, 0)])
def test_components_are_exact_for_any_signature_limit(
    spark, monkeypatch, max_signatures, crowds
):
    monkeypatch.setattr(pairs, "MAX_SIGNATURES", max_signatures)
    rng = random.Random(7)
    small_groups = [
        rng.sample(range(start, start + 6), 3)
        for start in range(0, 150, 5)
        for _ in range(7)
    ]
    groups = dict(
        enumerate(
            (1, members)
            for members in small_groups
            + [rng.sample(range(150), 40) for _ in range(crowds)]
        )
    )
    edges = [
        pair
        for pair, weight in compute_cooccurrence_weights(groups).items()
        if weight >= 3
    ]
    assert_rows(
        components_sharing_groups(*create_membership_tables(spark, groups), 3),
        find_connected_components(edges).items(),
    )


@pytest.mark.parametrize("slots", [4, 14])
def test_large_groups_and_components_avoid_pair_enumeration(spark, monkeypatch, slots):
    pair_dfs, original_meetings = [], pairs.meetings
    monkeypatch.setattr(
        pairs,
        "meetings",
        lambda *args: pair_dfs.append(original_meetings(*args)) or pair_dfs[-1],
    )
    groups = {0: (1, list(range(20_000)))} | {
        1 + slot: (1, list(range(19_000, 22_000))) for slot in range(slots)
    }
    components_df = components_sharing_groups(
        *create_membership_tables(spark, groups), 3
    )
    assert_rows(components_df.groupBy("component").count(), [(19_000, 3_000)])
    assert sum(df.count() for df in pair_dfs) == 0


@pytest.mark.parametrize(
    ("threshold", "min_size"), [(0.5, 5), (0.3, 1), (0.8, 2), (1.0, 1)]
)
def test_find_similar_sets_matches_brute_force_jaccard(
    spark, large_scale, threshold, min_size
):
    rng = random.Random(1)
    sets = {
        owner: {0, *rng.sample(range(14), rng.randrange(0, 10))} for owner in range(70)
    } | {70: set(range(200))}
    expected = [
        (left, right, len(sets[left] & sets[right]), similarity)
        for left, right in combinations(sets, 2)
        if (similarity := len(sets[left] & sets[right]) / len(sets[left] | sets[right]))
        >= threshold
        and min(len(sets[left]), len(sets[right])) >= min_size
    ]
    elements_df = make_df(
        spark,
        "owner long, item long",
        [(owner, item) for owner in sets for item in sets[owner]] * 2,
    )
    assert expected
    assert_rows(find_similar_sets(elements_df, threshold, min_size), expected)


def test_find_communities_detects_cliques_pairs_and_stars(spark):
    cliques = [list(range(start, start + 6)) for start in (0, 10, 20)]
    edges = [(*pair, 3) for clique in cliques for pair in combinations(clique, 2)] + [
        (5, 10, 1),
        (15, 20, 1),
    ]
    edges += [(30, 31, 2)] + [(44, leaf, 1) for leaf in range(40, 44)]
    communities_df = find_communities(
        make_df(spark, "one long, other long, weight long", edges)
    ).drop("strength")
    expected = [*cliques, [30, 31], list(range(40, 45))]
    assert_rows(
        communities_df,
        [
            (node, min(community), len(community))
            for community in expected
            for node in community
        ],
    )
