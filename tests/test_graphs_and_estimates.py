"""Compare iterative and approximate jobs with exact in-memory computations."""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations, groupby

import numpy as np
import pytest
from pyspark.sql.functions import lit

from cartwake.operators.clicks import parse_clicks
from cartwake.plans.ads.attribution import attribute_by_removal_effect
from cartwake.plans.categories.audience import (
    approx_category_overlap,
    approx_rolling_active_users,
    estimate_audience_overlaps,
    estimate_rolling_weekly_audiences,
    build_daily_audience_sketches,
)
from cartwake.plans.pages.graph import page_order_probability
from cartwake.plans.products.graph import product_communities, product_rank
from cartwake.plans.products.heavy_hitters import find_heavy_hitter_products
from cartwake.sources.schemas import ACTIONS, AD_LOG
from cartwake.streaming.audience import stream_approx_ad_reach
from tests.odd_data import generate_edge_case_tables
from tests.support import (
    make_action,
    ad_line,
    make_ad_log,
    assert_rows,
    make_table_df,
    order,
    query_rows,
    to_sorted_tuples,
    write_source,
)

PRODUCT_STEPS = """
    SELECT click_product_id, lead(click_product_id) OVER (PARTITION BY session_id ORDER BY action_ts, click_product_id)
    FROM session_actions WHERE kind = 'click' AND click_product_id <> -1"""


@pytest.fixture(params=["sample", "odd"])
def source(request, tmp_path):
    if request.param == "sample":
        return request.getfixturevalue("small_source")
    request.getfixturevalue("large_scale")
    return write_source(tmp_path, **generate_edge_case_tables())


def assert_estimates_within_tolerance(
    actual: list[tuple], expected: list[tuple], num_estimates: int
) -> None:
    """Assert that rows match, allowing the last ``num_estimates`` columns an error of 5% or 2, whichever is larger."""
    assert [row[:-num_estimates] for row in actual] == [
        row[:-num_estimates] for row in expected
    ]
    for row, expected_row in zip(actual, expected):
        assert row[-num_estimates:] == pytest.approx(
            expected_row[-num_estimates:], rel=0.05, abs=2
        )


def test_product_rank_matches_exact_pagerank(spark, source):
    steps = query_rows(source, PRODUCT_STEPS)
    click_counts = Counter(product for product, _ in steps)
    product_index = {product: i for i, product in enumerate(click_counts)}
    transitions = np.zeros((len(product_index), len(product_index)))
    for product, next_product in steps:
        if next_product not in (None, product):
            transitions[product_index[product], product_index[next_product]] += 1
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    scores = np.linalg.solve(
        np.eye(len(product_index)) - 0.85 * transitions.T,
        np.full(len(product_index), 0.15 / len(product_index)),
    )
    expected = [
        (product, scores[i], click_counts[product])
        for product, i in product_index.items()
    ]
    assert_rows(product_rank(spark, source), expected, tolerance=1e-7)


def test_order_probabilities_match_exact_markov_chain_solution(spark, source):
    rows = query_rows(
        source,
        "SELECT session_id, action_ts, page_id, kind = 'order' FROM session_actions",
    )
    pages = sorted({page for _, _, page, _ in rows})
    visits = np.zeros(len(pages))
    orders = np.zeros(len(pages))
    transitions = np.zeros((len(pages), len(pages)))
    for _, session in groupby(rows, key=lambda row: row[0]):
        previous_index = None
        for _, _, page, is_order in session:
            page_index = pages.index(page)
            visits[page_index] += 1
            orders[page_index] += is_order
            if previous_index is not None:
                transitions[previous_index, page_index] += 1
            if is_order:
                break
            previous_index = page_index
    probabilities = np.linalg.solve(
        np.diag(np.maximum(visits, 1)) - transitions, orders
    )
    expected = [
        (page, int(count), probability)
        for page, count, probability in zip(pages, visits, probabilities)
        if count
    ]
    assert_rows(page_order_probability(spark, source), expected)


def test_product_communities_have_high_modularity(spark, medium_source):
    edges = [
        (src, dst)
        for src, dst in query_rows(medium_source, PRODUCT_STEPS)
        if dst not in (None, src)
    ]
    result = to_sorted_tuples(product_communities(spark, medium_source))
    community = {product: label for product, _, label, _ in result}
    degrees = Counter(product for edge in edges for product in edge)
    sizes = Counter(community.values())
    assert result == [
        (product, degrees[product], label, sizes[label])
        for product, label in sorted(community.items())
    ]
    assert all(
        community[label] == label <= product for product, label in community.items()
    )
    volumes = Counter(community[product] for edge in edges for product in edge)
    internal_edge_fraction = np.mean(
        [community[src] == community[dst] for src, dst in edges]
    )
    assert (
        internal_edge_fraction
        - sum((volume / 2 / len(edges)) ** 2 for volume in volumes.values())
        >= 0.6
    )


def test_removal_effects_match_reference_markov_chain(spark):
    paths = [
        ("ab", True),
        ("ab", True),
        ("aba", False),
        ("b", False),
        ("bb", True),
        ("ca", False),
        ("d", False),
    ]
    lines = [
        (0, ad_line(step, str(user), ad))
        for user, (ads, _) in enumerate(paths)
        for step, ad in enumerate(ads)
    ]
    orders = [
        make_action(seconds=60, user_id=user, **order())
        for user, (_, ordered) in enumerate(paths)
        if ordered
    ]
    orders.append(make_action(seconds=2 * 86_400, user_id=6, **order()))

    def compute_conversions(removed_ad: str | None) -> float:
        probabilities = dict.fromkeys("abcd", 0.0)
        for _ in range(500):
            outcomes = defaultdict(list)
            for ads, ordered in paths:
                for ad, next_probability in zip(
                    ads, [*(probabilities[ad] for ad in ads[1:]), float(ordered)]
                ):
                    outcomes[ad].append(next_probability)
            probabilities = {
                ad: 0.0 if ad == removed_ad else np.mean(values)
                for ad, values in outcomes.items()
            }
        return sum(probabilities[ads[0]] for ads, _ in paths)

    effects = {
        ad: 1 - compute_conversions(ad) / compute_conversions(None) for ad in "abcd"
    }
    result = attribute_by_removal_effect(
        parse_clicks(make_table_df(spark, AD_LOG, make_ad_log(lines))),
        make_table_df(spark, ACTIONS, orders),
    )
    assert_rows(
        result.select("ad_id", "removal_effect", "attributed_orders"),
        [
            (ad, effect, 3 * effect / sum(effects.values()))
            for ad, effect in effects.items()
        ],
    )


def test_rolling_active_users_within_tolerance(spark, source):
    exact_sql = """
        SELECT action_day, click_category_id, count(*), count(DISTINCT user_id), (
            SELECT count(DISTINCT user_id) FROM timed_actions week
            WHERE week.click_category_id = today.click_category_id
                AND today.action_day - week.action_day BETWEEN 0 AND 6
        ) FROM timed_actions today WHERE kind = 'click' GROUP BY action_day, click_category_id"""
    assert_estimates_within_tolerance(
        to_sorted_tuples(approx_rolling_active_users(spark, source)),
        query_rows(source, exact_sql),
        2,
    )


def test_ad_reach_within_tolerance(spark, source):
    exact_sql = "SELECT event_day, ad_id, count(*), count(DISTINCT user_id) FROM ad_clicks GROUP BY ALL"
    reach = to_sorted_tuples(stream_approx_ad_reach(spark, source))
    assert_estimates_within_tolerance(reach, query_rows(source, exact_sql), 1)
    assert min(row[-1] for row in reach) >= 1


def test_category_overlaps_within_tolerance(spark, source):
    category_users_sql = "SELECT click_category_id, list(user_id) FROM typed_actions WHERE kind = 'click' GROUP BY ALL"
    users = {
        category: set(user_ids)
        for category, user_ids in query_rows(source, category_users_sql)
    }
    expected = [
        (a, b, len(users[a] | users[b]), len(users[a] & users[b]))
        for a, b in combinations(users, 2)
    ]
    assert_estimates_within_tolerance(
        to_sorted_tuples(approx_category_overlap(spark, source)), expected, 2
    )


def test_sketches_within_tolerance_at_high_cardinality(spark):
    def make_clicks(first_user_id: int, category: int, day: str):
        columns = {
            "click_category_id": lit(category),
            "action_time": lit(f"{day} 00:00:00"),
        }
        return (
            spark.range(first_user_id, first_user_id + 200_000)
            .toDF("user_id")
            .withColumns(columns)
        )

    base_df = make_clicks(0, 0, "2025-03-10")
    other_category_df = make_clicks(100_000, 1, "2025-03-10")
    assert_estimates_within_tolerance(
        to_sorted_tuples(estimate_audience_overlaps(base_df.union(other_category_df))),
        [(0, 1, 300_000, 100_000)],
        2,
    )
    later_df = make_clicks(100_000, 0, "2025-03-16")
    weekly_df = estimate_rolling_weekly_audiences(
        build_daily_audience_sketches(base_df.union(later_df))
    ).drop("action_day", "click_category_id")
    assert_estimates_within_tolerance(
        sorted(to_sorted_tuples(weekly_df), key=max),
        [(200_000,) * 3, (200_000, 200_000, 300_000)],
        2,
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    true_counts = {2**40: 200_000, 1: 1_200, 2: 599}
    clicks = spark.range(10, 600_010 - sum(true_counts.values()))
    for product, count in true_counts.items():
        clicks = clicks.union(spark.range(count).select(lit(product).cast("long")))
    actions = (
        clicks.repartition(5)
        .toDF("click_product_id")
        .withColumn("click_category_id", lit(1))
    )
    heavy_hitters = to_sorted_tuples(find_heavy_hitter_products(actions))
    assert [(product, total) for product, _, total in heavy_hitters] == [
        (1, 600_000),
        (2**40, 600_000),
    ]
    assert all(
        abs(estimate - true_counts[product]) <= 300
        for product, estimate, _ in heavy_hitters
    )
