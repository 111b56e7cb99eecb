"""Tests for cover trees and embedding deduplication against a brute-force pairwise comparison."""

from __future__ import annotations

import math
from collections import Counter
from itertools import combinations_with_replacement

import numpy as np
import pytest

from cartwake.llm.cover_tree import DISTANCE_EPSILON, CoverTree
from cartwake.llm.embeddings import (
    TILE_BYTES,
    find_embedding_duplicates,
    plan_tile_pairs,
)
from cartwake.llm.queries import read_corpus_table, vector_duplicates
from tests.llm.support import connected_components
from tests.support import assert_rows, to_sorted_tuples, make_df

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"


def unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def make_clustered_vectors(seed: int, dimensions: int, size: int = 30) -> np.ndarray:
    """Generate clusters from exact duplicates to widely spread, plus an arc spaced at the similarity threshold."""
    rng = np.random.default_rng(seed)
    spreads = [0, 1e-15, 1e-7, 0.01, 0.2, 0.3, 10]
    clusters = [
        rng.normal(size=dimensions) + spread * rng.normal(size=(size, dimensions))
        for spread in spreads
    ]
    angles = np.cumsum(math.acos(0.93) + np.array([-1e-9, -1e-9, 1e-9] * 4))
    arc = np.pad(
        np.column_stack([np.cos(angles), np.sin(angles)]), [(0, 0), (0, dimensions - 2)]
    )
    return rng.permutation(np.concatenate([*clusters, arc]))


def expected_rows(
    ids: list[int], vectors: np.ndarray, labels: np.ndarray, threshold: float = 0.93
) -> list[tuple]:
    adjacency = (unit(vectors) @ unit(vectors).T >= threshold) & (
        labels[:, None] == labels
    )
    components = connected_components(
        ids, [(ids[i], ids[j]) for i, j in zip(*adjacency.nonzero())]
    )
    return [
        (vec_id, degree - 1, components[vec_id], components[vec_id] == vec_id)
        for vec_id, degree in zip(ids, adjacency.sum(axis=1).tolist())
    ]


def test_cover_tree_levels_are_nested_and_radii_halve():
    tree, order = CoverTree.build(unit(make_clustered_vectors(0, 5)))
    assert sorted(order) == list(range(len(order)))
    for start, end, first_child, num_children, radius in tree.nodes[
        tree.nodes["children"] > 1
    ].tolist():
        children = tree.nodes[first_child : first_child + num_children]
        assert [start, *children["end"]] == [*children["start"], end]
        assert (
            np.linalg.norm(tree.points[start:end] - tree.points[start], axis=1).max()
            <= radius + DISTANCE_EPSILON
        )
        assert (
            children["radius"].max()
            <= 2.0 ** math.floor(math.log2(radius + DISTANCE_EPSILON))
            + DISTANCE_EPSILON
        )


@pytest.mark.parametrize(
    ("dimensions", "threshold"),
    [(2, 0.93), (5, 0.93), (5, 0.2), (64, 0.93), (8, 0.99999)],
)
def test_tree_traversal_matches_brute_force(dimensions, threshold):
    points = unit(make_clustered_vectors(dimensions, dimensions))
    for split in (1, 100):
        left_tree = CoverTree.build(points[:split])[0]
        right_tree = CoverTree.build(points[split:])[0]
        for tree, root in (
            (left_tree, 0),
            (right_tree, 0),
            (left_tree.beside(right_tree), len(left_tree.nodes)),
        ):
            indices = np.arange(len(tree.points))
            pair_mask = (
                (indices[:, None] < split) != (indices < split) if root else True
            )
            adjacency = (tree.points @ tree.points.T >= threshold) & pair_mask
            neighbour_weights, component_ids = tree.neighbourhoods(
                root, threshold, 1 + indices % 3
            )
            assert (
                neighbour_weights.tolist() == (adjacency @ (1 + indices % 3)).tolist()
            )
            assert component_ids.tolist() == list(
                connected_components(indices, zip(*adjacency.nonzero())).values()
            )


def test_dense_cluster_is_linked_without_enumerating_pairs():
    rng = np.random.default_rng(0)
    tree, _ = CoverTree.build(
        unit(np.concatenate([1 + 0.01 * rng.normal(size=(500, 16)), -np.ones((1, 16))]))
    )
    assert sum(len(nodes) for nodes, _ in tree.close_nodes(0, 0, 0.93)) == 2


@pytest.mark.parametrize(
    ("cell_vectors", "tile_bytes"), [(20, 2_000), (20, TILE_BYTES), (2_048, TILE_BYTES)]
)
def test_duplicates_match_brute_force_across_cell_and_tile_sizes(
    spark, cell_vectors, tile_bytes
):
    vectors = make_clustered_vectors(1, 6, size=45)
    rng = np.random.default_rng(1)
    ids = (rng.permutation(len(vectors)) * 2**33 - 5).tolist()
    labels = rng.choice(3, len(vectors), p=[0.9, 0.08, 0.02])
    embeddings = make_df(
        spark, EMBEDDINGS_SCHEMA, zip(ids, vectors.tolist(), labels.tolist())
    )
    result = find_embedding_duplicates(
        embeddings, cell_vectors=cell_vectors, tile_bytes=tile_bytes
    )
    assert_rows(result, expected_rows(ids, vectors, labels))


def test_cells_are_replicated_once_per_tile_and_tile_pair_size_is_bounded(spark):
    nodes = [f"31:2~{i}" for i in range(200)]
    pairs = list(combinations_with_replacement(nodes, 2))
    cells = make_df(
        spark,
        "node string, size long, centre array<double>",
        [(node, 10, [0.0, 1.0]) for node in nodes],
    )
    plan = plan_tile_pairs(
        cells, make_df(spark, "one string, other string", pairs), tile_bytes=3_200
    ).collect()
    assignments = {(tile_pair, node) for tile_pair, node, _ in plan}
    assert sorted(
        (node, partner) for _, node, partners in plan for partner in partners
    ) == sorted(pairs)
    assert all(
        (tile_pair, partner) in assignments
        for tile_pair, _, partners in plan
        for partner in partners
    )
    assert Counter(node for _, node in assignments) == dict.fromkeys(nodes, 10)
    assert (
        max(Counter(tile_pair for tile_pair, _ in assignments).values())
        < len(nodes) / 3
    )


def test_handles_edge_case_vectors_labels_and_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    singletons = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors)]
    singletons += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 2),
        (23, [1.0, 0.0, 0.0], 1),
    ]
    singletons += [(None, [1.0, 0.0], 1)]
    duplicates = [
        (31, [1.0, 0.0], 1),
        (31, [1.0, 0.0], 1),
        (30, [1e300, 1e299], 1),
        (32, [1e-300, -0.0], 1),
    ]
    embeddings = make_df(
        spark,
        f"{EMBEDDINGS_SCHEMA}, kept string, point long",
        [(*row, "own", 0) for row in singletons + duplicates],
    )
    expected = [(row[0], 0, row[0], True) for row in singletons] + [
        (row[0], 3, 30, row[0] == 30) for row in duplicates
    ]
    assert_rows(find_embedding_duplicates(embeddings), expected)


def test_sample_data_matches_brute_force_with_and_without_labels(spark, small_source):
    embeddings = read_corpus_table(spark, small_source, "embeddings")
    ids, vectors, labels = map(list, zip(*to_sorted_tuples(embeddings)))
    assert_rows(
        vector_duplicates(spark, small_source),
        expected_rows(ids, np.array(vectors), np.array(labels)),
    )
    unlabelled_result = find_embedding_duplicates(
        embeddings, threshold=0.42, label=None
    )
    assert_rows(
        unlabelled_result,
        expected_rows(ids, np.array(vectors), np.zeros(len(ids)), 0.42),
    )
