"""Cover trees and dual-tree range search over the unit vectors in a single task.

All points in a node are within its radius of its centre. Its children cover those points with half that radius, and
the first child shares the parent's centre (Beygelzimer, Kakade and Langford, "Cover trees for nearest neighbor").
Based on the distance between centres and the radii, a node pair is pruned if none of its point pairs can match and
accepted if all of them must. Only the remaining node pairs are expanded (Curtin et al., "Tree-independent dual-tree
algorithms").
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from cartwake.llm.arrays import lengths_to_offsets, concat_ranges

# The square root halves the significant digits of near-zero distances, so bounds must hold by at least this margin.
DISTANCE_EPSILON = 1e-6

_NODE_DTYPE = np.dtype(
    [
        ("start", "i8"),
        ("end", "i8"),
        ("first_child", "i8"),
        ("children", "i8"),
        ("radius", "f8"),
    ]
)


def cosine_to_distance(cosine: float | np.ndarray) -> float | np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


@dataclass(frozen=True)
class CoverTree:
    """An array-backed cover tree.

    Points are ordered so that each node is a contiguous range starting with its centre. A leaf is its own child.
    """

    points: np.ndarray
    nodes: np.ndarray

    @classmethod
    def build(cls, points: np.ndarray) -> tuple[CoverTree, np.ndarray]:
        """Build a tree and return it with the permutation applied to ``points``."""
        order = np.arange(len(points))
        ranges = [(0, len(points))]
        nodes = []
        for start, end in ranges:
            if end - start == 1:
                nodes.append((start, end, len(nodes), 1, 0.0))
                continue
            members = order[start:end]
            cosines = points[members] @ points[members].T
            radius = float(cosine_to_distance(cosines[0].min()))
            # Level radii are powers of two. Numerically indistinguishable points all become leaves.
            child_radius = (
                2.0 ** math.floor(math.log2(radius - DISTANCE_EPSILON))
                if radius > 2 * DISTANCE_EPSILON
                else 0.0
            )
            covers = cosines > (
                1 - child_radius * child_radius / 2 if child_radius else math.inf
            )
            np.fill_diagonal(covers, True)
            centres = np.full(len(members), -1)
            for member in range(len(members)):
                if centres[member] < 0:
                    centres[covers[member] & (centres < 0)] = member
            order[start:end] = members[np.argsort(centres, kind="stable")]
            child_offsets = start + lengths_to_offsets(
                np.unique(centres, return_counts=True)[1]
            )
            nodes.append((start, end, len(ranges), len(child_offsets) - 1, radius))
            ranges.extend(zip(child_offsets[:-1].tolist(), child_offsets[1:].tolist()))
        return cls(points[order], np.array(nodes, _NODE_DTYPE)), order

    @classmethod
    def from_bytes(cls, point_bytes: bytes, node_bytes: bytes) -> CoverTree:
        """Deserialize a tree from the raw bytes of its ``points`` and ``nodes`` arrays."""
        nodes = np.frombuffer(node_bytes, _NODE_DTYPE)
        return cls(np.frombuffer(point_bytes).reshape(nodes["end"][0], -1), nodes)

    def beside(self, other: CoverTree) -> CoverTree:
        """Concatenate two trees, offsetting the point and node indices of ``other`` to follow this tree's."""
        shifted_nodes = other.nodes.copy()
        shifted_nodes["start"] += len(self.points)
        shifted_nodes["end"] += len(self.points)
        shifted_nodes["first_child"] += len(self.nodes)
        return CoverTree(
            np.concatenate([self.points, other.points]),
            np.concatenate([self.nodes, shifted_nodes]),
        )

    def close_nodes(
        self, left_root: int, right_root: int, threshold: float
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield node pairs, in either order, that cover the matching point pairs between two subtrees.

        Each point pair with cosine similarity of at least ``threshold`` is covered by exactly one node pair. No other
        point pair is covered.
        """
        max_distance = cosine_to_distance(threshold)
        nodes = self.nodes
        stack = [(left_root, np.array([right_root]))]
        while stack:
            node, candidates = stack.pop()
            rows = nodes["first_child"][node] + np.arange(nodes["children"][node])
            columns = concat_ranges(
                nodes["first_child"][candidates], nodes["children"][candidates]
            )
            cosines = (
                self.points[nodes["start"][rows]]
                @ self.points[nodes["start"][columns]].T
            )
            row_is_leaf, column_is_leaf = (
                nodes["children"][rows] == 1,
                nodes["children"][columns] == 1,
            )
            row, column = np.divmod(np.flatnonzero(cosines >= threshold), len(columns))
            is_leaf_pair = row_is_leaf[row] & column_is_leaf[column]
            yield rows[row[is_leaf_pair]], columns[column[is_leaf_pair]]
            unresolved = [
                (rows[row], columns, cosines[row])
                for row in np.flatnonzero(~row_is_leaf)
            ]
            for column in np.flatnonzero(~column_is_leaf & row_is_leaf.any()):
                unresolved.append(
                    (columns[column], rows[row_is_leaf], cosines[row_is_leaf, column])
                )
            for internal_node, other_nodes, centre_cosines in unresolved:
                gap = cosine_to_distance(centre_cosines) - max_distance
                slack = (
                    nodes["radius"][internal_node]
                    + nodes["radius"][other_nodes]
                    + DISTANCE_EPSILON
                )
                if len(matched_nodes := other_nodes[gap < -slack]):
                    yield np.full(len(matched_nodes), internal_node), matched_nodes
                if len(nodes_to_expand := other_nodes[np.abs(gap) <= slack]):
                    stack.append((internal_node, nodes_to_expand))

    def neighbourhoods(
        self, other_root: int, threshold: float, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each point's total neighbour weight in the other tree and its connected component label.

        The label is the smallest point index in the component. ``other_root`` is the root of the second tree. If it
        is 0, the first tree is self-joined and each point counts as its own neighbour.
        """
        pairs = [
            np.concatenate(side)
            for side in zip(*self.close_nodes(0, other_root, threshold))
        ]
        source_nodes = np.concatenate(pairs)
        target_nodes = np.concatenate(pairs[::-1])
        start = self.nodes["start"]
        end = self.nodes["end"]
        num_points = len(self.points)
        prefix_sums = lengths_to_offsets(weights)
        matched_weights = np.bincount(
            source_nodes,
            (prefix_sums[end] - prefix_sums[start])[target_nodes],
            len(self.nodes),
        )
        weight_deltas = np.bincount(
            start, matched_weights, num_points + 1
        ) - np.bincount(end, matched_weights, num_points + 1)
        neighbour_weights = np.cumsum(weight_deltas)[:-1].astype(np.int64) // (
            1 if other_root else 2
        )

        matched_nodes = np.flatnonzero(matched_weights)
        node_sizes = (end - start)[matched_nodes]
        sources = np.concatenate(
            [start[pairs[0]], concat_ranges(start[matched_nodes], node_sizes)]
        )
        targets = np.concatenate(
            [start[pairs[1]], np.repeat(start[matched_nodes], node_sizes)]
        )
        return neighbour_weights, _label_components(num_points, sources, targets)


def _label_components(
    num_points: int, sources: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Label each point with the smallest index in its connected component, using union-find with path compression."""
    roots = np.arange(num_points)
    while (roots_differ := roots[sources] != roots[targets]).any():
        sources = roots[sources[roots_differ]]
        targets = roots[targets[roots_differ]]
        np.minimum.at(roots, np.maximum(sources, targets), np.minimum(sources, targets))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
