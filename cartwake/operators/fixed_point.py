"""Iterative solver for linear fixed-point problems on graphs, such as PageRank and Markov chain absorption."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, zeroifnull

from cartwake.operators.skew import find_hot_keys, repeated_join
from cartwake.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

HOPS_PER_PASS = 7
MAX_PASSES = 2_000

# A norm derived from inner products is only accurate to about the square root of machine epsilon.
_NORM_EPSILON = 1e-7


def solve_fixed_point(
    edges: DataFrame, constants: DataFrame, tolerance: float = 1e-10
) -> DataFrame:
    """Solve ``value(target) = constant(target) + sum of share * value(source)`` over the edges.

    ``edges`` has ``source``, ``target`` and ``share``; ``constants`` has ``node`` and ``value``. Any other columns of
    ``constants`` identify independent systems over the same edges. Nodes that receive no value are omitted.

    Plain fixed-point iteration converges slowly, so this uses restarted GMRES, to a residual of ``tolerance`` relative
    to the constants. Each pass propagates the residual a few hops along the edges, then takes the linear combination
    of those hops that minimizes the residual. Only their inner products are collected to the driver.
    """
    edges, edge_count = materialize_with_count(
        edges.select(col("source").alias("node"), "target", "share")
    )
    with repeated_join(
        edges, find_hot_keys(edges, "node", row_count=edge_count), edge_count
    ) as join_edges:
        return _iterate_until_converged(
            join_edges, constants.dropna(subset="node"), tolerance
        )


def _iterate_until_converged(
    join_edges: Callable[[DataFrame], DataFrame], constants: DataFrame, tolerance: float
) -> DataFrame:
    keys = constants.drop("value").columns
    hops = [col(f"hop_{hop}") for hop in range(HOPS_PER_PASS + 1)]
    deltas = [before - after for before, after in zip(hops, hops[1:])]
    inner_products = _inner_products([*deltas, hops[0]])
    state = constants.select(
        *keys, lit(0.0).alias("value"), col("value").cast("double").alias("hop_0")
    )
    threshold, best_residual = None, np.inf
    for _ in range(MAX_PASSES):
        state, metrics = materialize_with_metrics(
            _propagate_values(state, join_edges, keys), **inner_products
        )
        gram_matrix = _as_matrix(metrics, len(hops))
        residual = np.sqrt(gram_matrix[-1, -1])
        threshold = tolerance * residual if threshold is None else threshold
        best_residual = min(best_residual, residual)
        weights, residual_bound = _choose_weights(gram_matrix, best_residual)
        state = state.select(
            *keys,
            (col("value") + _linear_combination(weights, hops)).alias("value"),
            (hops[0] - _linear_combination(weights, deltas)).alias("hop_0"),
        )
        if residual_bound <= threshold:
            return state.drop("hop_0")
    raise ArithmeticError(
        f"the values did not settle within {MAX_PASSES * HOPS_PER_PASS} hops"
    )


def _target_keys(keys: list[str]) -> list[Column | str]:
    """Return the grouping keys with each edge's ``target`` substituted for ``node``."""
    return [col("target").alias("node") if key == "node" else key for key in keys]


def _propagate_values(
    state: DataFrame, join_edges: Callable[[DataFrame], DataFrame], keys: list[str]
) -> DataFrame:
    """Add columns ``hop_1`` onward, each computed by propagating the previous hop's values along the edges."""
    flow = state.select(*keys, col("hop_0").alias("flow"))
    inflow = F.sum(col("share") * col("flow")).alias("flow")
    for hop in range(1, HOPS_PER_PASS + 1):
        flow = materialize(join_edges(flow).groupBy(*_target_keys(keys)).agg(inflow))
        state = state.unionByName(
            flow.withColumnRenamed("flow", f"hop_{hop}"), allowMissingColumns=True
        )
    return state.groupBy(*keys).agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in state.drop(*keys).columns)
    )


def _inner_products(vectors: list[Column]) -> dict[str, Column]:
    """Return aggregate expressions for the upper triangle of the vectors' Gram matrix."""
    size = len(vectors)
    return {
        f"{i}_{j}": F.sum(vectors[i] * vectors[j])
        for i in range(size)
        for j in range(i, size)
    }


def _as_matrix(upper_triangle: dict[str, float | None], size: int) -> np.ndarray:
    return np.array(
        [
            [upper_triangle[f"{min(i, j)}_{max(i, j)}"] or 0.0 for j in range(size)]
            for i in range(size)
        ]
    )


def _choose_weights(
    gram_matrix: np.ndarray, best_residual: float
) -> tuple[np.ndarray, float]:
    """Return the weight of each hop and an upper bound on the resulting residual.

    Least squares can stall, so it is used only if it halves the best residual so far. Otherwise all weights are 1,
    which is equivalent to plain fixed-point iteration.
    """
    norms = np.sqrt(np.diag(gram_matrix))

    def compute_residual_bound(weights: np.ndarray) -> float:
        coeffs = np.append(-weights, 1.0)
        return float(
            np.sqrt(max(coeffs @ gram_matrix @ coeffs, 0.0))
            + _NORM_EPSILON * np.abs(coeffs) @ norms
        )

    scale = np.where(norms[:-1] > 0, norms[:-1], 1.0)
    scaled = gram_matrix[:-1, :-1] / np.outer(scale, scale)
    weights = (
        np.linalg.lstsq(scaled, gram_matrix[:-1, -1] / scale, rcond=1e-11)[0] / scale
    )
    if compute_residual_bound(weights) > best_residual / 2:
        weights = np.ones(len(scale))
    return weights, compute_residual_bound(weights)


def _linear_combination(weights: np.ndarray, vectors: list[Column]) -> Column:
    return sum(vector * float(weight) for weight, vector in zip(weights, vectors))
