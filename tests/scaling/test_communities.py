"""Tests that community detection does not collect node labels on the driver."""

from __future__ import annotations

import pytest

from cartwake.operators.communities import find_communities
from cartwake.operators.skew import HOT_ROWS_SETTING
from tests.scaling.support import capture_materialized_plans
from tests.support import assert_rows, make_df

STAR_GRAPH_EDGES = [
    (hub + leaf, 1 if leaf else 15, hub, 16) for hub in (0, 100) for leaf in range(16)
]


@pytest.fixture
def links(spark):
    return make_df(
        spark,
        "one long, other long, weight long",
        [(hub, node, 1) for node, _, hub, _ in STAR_GRAPH_EDGES if node != hub],
    )


def test_labels_are_never_broadcast(links, monkeypatch):
    plans = capture_materialized_plans(monkeypatch)
    assert_rows(find_communities(links), STAR_GRAPH_EDGES)
    assert plans and not any("Broadcast" in plan for plan in plans)


def test_skew_handling_for_hub_nodes_does_not_change_labels(links, configure):
    configure(HOT_ROWS_SETTING, 12)
    assert_rows(find_communities(links), STAR_GRAPH_EDGES)
