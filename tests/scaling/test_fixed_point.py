"""Tests that fixed-point iteration propagates values without reshuffling the edges."""

from __future__ import annotations

from cartwake.operators.fixed_point import solve_fixed_point
from tests.scaling.support import capture_materialized_plans
from tests.support import assert_rows, make_df


def test_iterations_do_not_reshuffle_edges(spark, large_scale, monkeypatch):
    edges = make_df(
        spark,
        "source long, target long, share double",
        [(0, leaf, 0.04) for leaf in range(1, 21)],
    )
    plans = capture_materialized_plans(monkeypatch)
    solution = solve_fixed_point(
        edges, make_df(spark, "node long, value double", [(0, 1.0)])
    )
    assert_rows(solution, [(0, 1.0), *((leaf, 0.04) for leaf in range(1, 21))])
    join_plans = [plan.partition("Join")[2] for plan in plans if "Join" in plan]
    assert join_plans and not any(
        "Exchange" in join_plan.partition("Scan")[0] for join_plan in join_plans
    )
