"""Exact near-duplicate detection for embeddings, using a dual-tree self-join on a cover tree.

Spark builds and traverses the top of the tree, one level per pass. An oversized node samples some of its vectors as
centres. Each centre gets one child for its assigned vectors within half the node's radius, and one for the rest of
its assigned vectors. A table of candidate node pairs is refined at each level and pruned using the covering radii:
distant pairs are dropped, and pairs that lie entirely within the distance threshold are linked without comparing their
vectors. Small nodes are *cells*, and :mod:`cartwake.llm.cover_tree` traverses their remaining pairs. Cells are hashed
into *tiles* of a few megabytes, and a cell is shuffled once per tile that holds any of its candidate cells.

Links are counted and merged into components but never enumerated, so a huge cluster of near-duplicates takes linear
work. Pruning depends on the data: for uniformly distributed high-dimensional vectors, no cell pairs are pruned.
"""

from __future__ import annotations

from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_repeat,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    expr,
    forall,
    get,
    greatest,
    least,
    lit,
    lpad,
    pmod,
    regexp_extract,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from cartwake.functions.columns import pushdown_barrier
from cartwake.llm.components import star_components
from cartwake.llm.cover_tree import DISTANCE_EPSILON, CoverTree, cosine_to_distance
from cartwake.llm.frames import SaltedGroups, let
from cartwake.session import get_shuffle_partitions
from cartwake.workspace import materialize, materialize_with_metrics

CELL_VECTORS = 2_048
TILE_BYTES = 8 << 20

_MAX_CENTERS = 16
_MAX_DISTANCE = 2.0
_KEY_TYPE = pa.binary(16)


def _total(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _euclidean_distance(left: Column, right: Column) -> Column:
    return sqrt(_total(zip_with(left, right, lambda x, y: (x - y) * (x - y))))


def _l2_normalize(vector: Column) -> Column:
    """Return the unit vector, or null for a zero or non-finite input. Rescales first to avoid overflow on squaring."""

    def divide(values: Column, divisor: Column) -> Column:
        return let(
            divisor, lambda denominator: transform(values, lambda x: x / denominator)
        )

    def normalize(scaled: Column) -> Column:
        return divide(scaled, sqrt(_total(transform(scaled, lambda x: x * x))))

    max_abs = greatest(array_max(vector), -array_min(vector))
    is_finite = forall(vector, lambda x: F.abs(x) < float("inf"))
    return when(is_finite & (max_abs > 0), let(divide(vector, max_abs), normalize))


def find_embedding_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.93,
    vec_id: str = "vec_id",
    embedding: str = "embedding",
    label: str | None = "label",
    cell_vectors: int = CELL_VECTORS,
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row. Other columns are ignored.

    Two rows are linked if they have the same ``label`` (unless that is ``None``) and the same dimension, and their
    double-precision cosine similarity is at least ``threshold``. ``n_links`` counts a row's links, ``component_id`` is
    the minimum id in its connected component, and ``kept`` flags the row with that id. A row has no links if its id or
    label is null, or its vector is null, zero or contains a null or non-finite value. Duplicate rows are linked to each
    other. Rows with the same id but different vectors have separate link counts and share a component.

    A task holds about twice ``tile_bytes`` of vectors at a time. Neither that nor ``cell_vectors`` affects the result.
    """
    if not -1 <= threshold < 1 or min(cell_vectors, tile_bytes) < 1:
        raise ValueError(
            "the threshold must lie in [-1, 1), and cell_vectors and tile_bytes must be positive"
        )
    rows = embeddings.select(
        col(vec_id).cast("long").alias("vec_id"),
        (lit(0) if label is None else col(label)).cast("string").alias("label"),
        pushdown_barrier(
            let(col(embedding).cast("array<double>"), _l2_normalize)
        ).alias("unit"),
    )
    root_key = concat(F.hex("label"), lit(":"), array_size("unit").cast("string"))
    hash_parts = (
        lpad(F.hex(xxhash64(lit(seed), root_key, "unit")), 16, "0") for seed in (0, 1)
    )
    point_key = when(
        col("vec_id").isNotNull() & root_key.isNotNull(), unhex(concat(*hash_parts))
    )
    rows = materialize(
        rows.select("vec_id", root_key.alias("root"), "unit", point_key.alias("point"))
    )

    # Deduplicate identical vectors into one point, weighted by their row count and identified by their minimum id.
    point_groups = SaltedGroups(
        rows.where("point IS NOT NULL"), "point", spread_by="vec_id"
    )
    points = materialize(
        point_groups.totals(
            id=F.min("vec_id"),
            weight=F.count("*"),
            node=F.first("root"),
            vector=F.first("unit"),
        )
    )
    neighborhoods = _find_neighborhoods(
        points.drop("_salts"), threshold, cell_vectors, tile_bytes
    )

    close_weights = neighborhoods.groupBy("point").agg(
        F.sum("close_weight").alias("close_weight")
    )
    linked = materialize(
        point_groups.join(points.join(close_weights, "point")).select(
            "vec_id", "id", "close_weight"
        )
    )
    components = star_components(
        neighborhoods.select("id", "leader").union(linked.select("vec_id", "id"))
    )
    link_counts = linked.join(
        components.toDF("vec_id", "component"), "vec_id", "left"
    ).selectExpr(
        "vec_id",
        "close_weight - 1 AS n_links",
        "coalesce(component, vec_id) AS component_id",
    )
    unlinked = rows.where("point IS NULL").select("vec_id", lit(0), "vec_id")
    return link_counts.union(unlinked).withColumn(
        "kept", expr("vec_id <=> component_id")
    )


def _find_neighborhoods(
    points: DataFrame, threshold: float, cell_vectors: int, tile_bytes: int
) -> DataFrame:
    """Return rows of ``point``, ``id``, a connected ``leader`` and a partial neighbour weight, ``close_weight``."""
    # Each root is centred on the origin, so every unit vector is at distance 1.
    origin = array_repeat(lit(0.0), size("vector"))
    points = points.withColumns(
        {"parent": col("node"), "centre": origin, "distance": lit(1.0)}
    )
    max_distance = float(cosine_to_distance(threshold))
    candidate_pairs = None
    results = []
    for level in count():
        nodes, node_metrics = materialize_with_metrics(
            points.groupBy("node", "parent").agg(
                F.first("centre").alias("centre"),
                F.max("distance").alias("radius"),
                F.count("*").alias("size"),
                F.sum("weight").alias("weight"),
                F.min("id").alias("id"),
            ),
            crowded=count_if(col("size") > cell_vectors),
        )
        parents = (
            nodes.select("node", "node") if candidate_pairs is None else candidate_pairs
        )
        pairs, pair_metrics = materialize_with_metrics(
            _candidate_child_pairs(
                parents.toDF("first", "second"), nodes, max_distance
            ),
            close=count_if("throughout"),
        )
        if pair_metrics["close"]:
            results.append(
                _link_fully_connected_pairs(
                    points, pairs.where("throughout").select("one", "other")
                )
            )
        candidate_pairs = pairs.where("NOT throughout").select("one.node", "other.node")
        if not node_metrics["crowded"]:
            break
        points = materialize(_split_oversized_nodes(points, nodes, level, cell_vectors))
    tile_plan = plan_tile_pairs(nodes, candidate_pairs, tile_bytes)
    cell_results = _traverse_cell_trees(
        points.select("node", "point", "id", "weight", "vector"), tile_plan, threshold
    )
    return materialize(reduce(DataFrame.union, results, cell_results))


def _split_oversized_nodes(
    points: DataFrame, nodes: DataFrame, level: int, cell_vectors: int
) -> DataFrame:
    """Assign the points of oversized nodes to child nodes. A cell is carried forward as its own only child."""
    sample_hash = xxhash64("point", lit(level))
    buckets = points.groupBy("node", pmod(sample_hash, lit(_MAX_CENTERS)).alias("slot"))
    samples = buckets.agg(
        F.min(struct(sample_hash.alias("draw"), "vector")).alias("drawn")
    )
    samples = samples.groupBy("node").agg(
        sort_array(collect_list("drawn"))["vector"].alias("centres")
    )
    num_centres = least(ceil(2 * col("size") / cell_vectors), lit(_MAX_CENTERS)).cast(
        "int"
    )
    half_radius = (col("radius") if level else lit(_MAX_DISTANCE)) / 2
    splits = nodes.where(col("size") > cell_vectors).join(samples, "node")
    splits = splits.select(
        "node",
        F.slice("centres", 1, num_centres).alias("centres"),
        half_radius.alias("half_radius"),
    )

    def score_centre(centre: Column, index: Column) -> Column:
        # Break ties by hash so that even indistinguishable points are split across children.
        distance = _euclidean_distance(centre, col("vector")).alias("distance")
        return struct(
            distance, xxhash64(sample_hash, index).alias("tie"), index.alias("place")
        )

    groups = SaltedGroups(points, "node", spread_by="point")
    separator = when(col("nearest.distance") <= col("half_radius"), "/").otherwise("~")
    return (
        groups.join(groups.totals().join(splits, "node", "left"))
        .withColumn(
            "nearest", pushdown_barrier(array_min(transform("centres", score_centre)))
        )
        .select(
            *("point", "id", "weight", "vector"),
            coalesce(
                concat("node", separator, col("nearest.place").cast("string")), "node"
            ).alias("node"),
            col("node").alias("parent"),
            coalesce(get("centres", "nearest.place"), "centre").alias("centre"),
            coalesce("nearest.distance", "distance").alias("distance"),
        )
    )


def _candidate_child_pairs(
    parent_pairs: DataFrame, nodes: DataFrame, max_distance: float
) -> DataFrame:
    """Return the unordered child pairs that may contain neighbours. ``throughout`` flags fully connected pairs."""

    def select_children(parent_col: str, side: str) -> DataFrame:
        return nodes.select(col("parent").alias(parent_col), struct("*").alias(side))

    gap = _euclidean_distance(col("one.centre"), col("other.centre")) - max_distance
    slack = col("one.radius") + col("other.radius") + DISTANCE_EPSILON
    sides = (col(side).dropFields("centre").alias(side) for side in ("one", "other"))
    return (
        parent_pairs.join(select_children("first", "one"), "first")
        .join(select_children("second", "other"), "second")
        .where(expr("first <> second OR one.node <= other.node") & (gap <= slack))
        .select(*sides, (gap < -slack).alias("throughout"))
    )


def _link_fully_connected_pairs(points: DataFrame, pairs: DataFrame) -> DataFrame:
    """Give each point the total weight of the nodes fully connected to its own, and link the nodes by minimum id."""
    directed = pairs.union(pairs.where("one.node <> other.node").select("other", "one"))
    weights = (
        directed.groupBy("one.node", "one.id")
        .agg(F.sum("other.weight"))
        .toDF("node", "leader", "close_weight")
    )
    groups = SaltedGroups(
        points.select("node", "point", "id"), "node", spread_by="point"
    )
    point_weights = groups.join(groups.totals().join(weights, "node")).select(
        "point", "id", "leader", "close_weight"
    )
    return point_weights.union(pairs.select(lit(None), "one.id", "other.id", lit(0)))


def plan_tile_pairs(cells: DataFrame, pairs: DataFrame, tile_bytes: int) -> DataFrame:
    """Return each tile pair (``meeting``) that needs a ``node``, and the ``partners`` to compare it with there.

    ``cells`` has each ``node`` with its ``size`` and ``centre``. Each row of ``pairs`` is assigned to one tile pair.
    """
    roots = SaltedGroups(
        cells.withColumn("root", regexp_extract("node", "^[^/~]+", 0)),
        "root",
        spread_by="node",
    )
    vector_bytes = col("size") * size("centre") * np.dtype(float).itemsize
    tiled = roots.join(
        roots.totals(tiles=ceil(F.sum(vector_bytes) / tile_bytes))
    ).select("node", "root", "tiles")
    tile_ids = [pmod(xxhash64(side), col("tiles")) for side in ("node", "partner")]
    tile_pair_key = concat_ws(" ", "root", least(*tile_ids), greatest(*tile_ids)).alias(
        "meeting"
    )
    both_sides = expr("stack(2, node, partner, partner, NULL) AS (node, partner)")
    assignments = (
        pairs.toDF("node", "partner")
        .join(tiled, "node")
        .select(tile_pair_key, both_sides)
    )
    return assignments.groupBy("meeting", "node").agg(
        collect_list("partner").alias("partners")
    )


def _traverse_cell_trees(
    points: DataFrame, tile_plan: DataFrame, threshold: float
) -> DataFrame:
    """Build each cell's tree once, shuffle it to its tile pairs, and traverse it against its partners' trees."""

    def build_tree(key: tuple, cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("point")
        tree, order = CoverTree.build(
            np.asarray(cell["vector"].combine_chunks().flatten()).reshape(len(cell), -1)
        )
        cell = cell.take(order)
        arrays = {
            "points": tree.points,
            "nodes": tree.nodes,
            "ids": cell["id"],
            "weights": cell["weight"],
        }
        buffers = {name: np.asarray(array).tobytes() for name, array in arrays.items()}
        return pa.Table.from_pylist(
            [
                {
                    "node": key[0].as_py(),
                    "keys": b"".join(cell["point"].to_pylist()),
                    **buffers,
                }
            ]
        )

    def compare_cells(cells: list[dict]) -> pa.RecordBatch:
        first, *rest = (
            CoverTree.from_bytes(cell["points"], cell["nodes"]) for cell in cells
        )
        keys, ids, weights = (
            b"".join(cell[name] for cell in cells)
            for name in ("keys", "ids", "weights")
        )
        ids = np.frombuffer(ids, np.int64)
        weights = np.frombuffer(weights, np.int64)
        trees, other_root = (
            (first.beside(*rest), len(first.nodes)) if rest else (first, 0)
        )
        close_weight, leaders = trees.neighbourhoods(other_root, threshold, weights)
        point_keys = pa.Array.from_buffers(
            _KEY_TYPE, len(ids), [None, pa.py_buffer(keys)]
        ).cast(pa.binary())
        columns = {
            "point": point_keys,
            "id": ids,
            "leader": ids[leaders],
            "close_weight": close_weight,
        }
        return pa.record_batch(columns).filter(close_weight > 0)

    def process_tile_pair(tile_pair: pa.Table) -> pa.Table:
        cells_by_node = {cell["node"]: cell for cell in tile_pair.to_pylist()}
        pairs = (
            (cell, cells_by_node[partner])
            for cell in cells_by_node.values()
            for partner in cell["partners"]
        )
        return pa.Table.from_batches(
            [
                compare_cells([left] if left is right else [left, right])
                for left, right in pairs
            ]
        )

    schema = "node string, keys binary, points binary, nodes binary, ids binary, weights binary"
    num_partitions = get_shuffle_partitions(points.sparkSession)
    cells = materialize(
        points.repartition(num_partitions, "node")
        .groupBy("node")
        .applyInArrow(build_tree, schema)
    )
    tile_pairs = (
        cells.join(tile_plan, "node")
        .repartition(num_partitions, "meeting")
        .groupBy("meeting")
    )
    return tile_pairs.applyInArrow(
        process_tile_pair, "point binary, id long, leader long, close_weight long"
    )
