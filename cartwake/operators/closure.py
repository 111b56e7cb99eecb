"""Expected visit counts (the fundamental matrix) of a Markov chain, computed on a distributed tiled matrix."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, posexplode, sequence, when

from cartwake.functions.columns import integer_quotient
from cartwake.operators.ordered import number_rows
from cartwake.operators.skew import find_hot_keys
from cartwake.workspace import materialize, materialize_with_count

TILE_SIDE = 256

_TILE_SCHEMA = "row long, column long, cells array<double>"


def compute_expected_visits(
    states: DataFrame, transitions: DataFrame, tile_size: int = TILE_SIDE
) -> DataFrame:
    """Return the expected ``visits`` to ``target`` starting from ``source``, counting the start and omitting zeros.

    ``states`` lists every state once. ``transitions`` holds the probability (``share``) of moving from ``source`` to
    ``target``. The chain must be absorbing: every path must eventually terminate.

    Uses block Gauss-Jordan elimination. Each pass allows paths through one more block of ``tile_size`` states, and
    updates each tile from itself and three others. Only non-zero tiles are stored. A dense chain of n states takes
    n / ``tile_size`` passes over n * n values.
    """
    states, state_count = materialize_with_count(states.toDF("state"))
    numbered = number_rows(
        states, [], ["state"], "number", find_hot_keys(states, row_count=state_count)
    )
    index = col("number") - 1
    positions = materialize(
        numbered.select(
            "state",
            integer_quotient(index, lit(tile_size)).alias("block"),
            index % tile_size,
        )
    )
    sources = positions.toDF("source", "row", "down")
    targets = positions.toDF("target", "column", "across")

    def build_tile(key: tuple, entries: pa.Table) -> pa.Table:
        cells = np.bincount(entries["cell"], entries["share"], tile_size * tile_size)
        return pa.table(
            {"row": [key[0].as_py()], "column": [key[1].as_py()], "cells": [cells]}
        )

    indexed = transitions.join(sources, "source").join(targets, "target")
    indexed = indexed.select(
        "row",
        "column",
        (col("down") * tile_size + col("across")).alias("cell"),
        "share",
    )
    tiles = indexed.groupBy("row", "column").applyInArrow(build_tile, _TILE_SCHEMA)
    block_count = math.ceil(state_count / tile_size)
    for pivot in range(block_count):
        tiles = materialize(
            _update_tiles_via_block(tiles, pivot, block_count, tile_size)
        )

    cells = tiles.select(
        "row", "column", posexplode("cells").alias("cell", "visits")
    ).where("visits > 0")
    cells = cells.withColumns(
        {
            "down": integer_quotient("cell", lit(tile_size)),
            "across": col("cell") % tile_size,
        }
    )
    later_visits = cells.join(sources, ["row", "down"]).join(
        targets, ["column", "across"]
    )
    all_visits = later_visits.select("source", "target", "visits").union(
        states.select("state", "state", lit(1.0))
    )
    return all_visits.groupBy("source", "target").agg(F.sum("visits").alias("visits"))


def _update_tiles_via_block(
    tiles: DataFrame, pivot: int, block_count: int, tile_size: int
) -> DataFrame:
    """Add to each tile the paths that enter the ``pivot`` block, stay in it for any number of steps, and leave it."""

    def update_tile(key: tuple, group: pa.Table) -> pa.Table:
        row, column = (scalar.as_py() for scalar in key)
        matrices = np.asarray(group["cells"].combine_chunks().flatten()).reshape(
            -1, tile_size, tile_size
        )
        tile_map = dict(
            zip(zip(group["row"].to_pylist(), group["column"].to_pylist()), matrices)
        )
        cells = tile_map.get((row, column), np.zeros((tile_size, tile_size)))
        if (row, pivot) in tile_map and (pivot, column) in tile_map:
            identity_minus_pivot = np.eye(tile_size) - tile_map.get((pivot, pivot), 0)
            cells = cells + tile_map[row, pivot] @ np.linalg.solve(
                identity_minus_pivot, tile_map[pivot, column]
            )
        return pa.table({"row": [row], "column": [column], "cells": [cells.ravel()]})[
            : int(cells.any())
        ]

    def explode_destinations(axis: str) -> Column:
        all_blocks = sequence(lit(0).cast("long"), lit(block_count - 1))
        return explode(when(col(axis) == pivot, all_blocks).otherwise(array(axis)))

    replicated = tiles.withColumn("to_row", explode_destinations("row")).withColumn(
        "to_column", explode_destinations("column")
    )
    return replicated.groupBy("to_row", "to_column").applyInArrow(
        update_tile, _TILE_SCHEMA
    )
