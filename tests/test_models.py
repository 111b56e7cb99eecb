"""Evaluate models on holdout data and check for data leakage."""

from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col
from cartwake.models.anomalies import score_sessions
from cartwake.models.click_fraud import click_fraud_scores, score_users
from cartwake.models.forecast import ad_click_forecast, forecast_clicks
from cartwake.models.keywords import classify_keywords, keyword_category_model
from cartwake.models.next_page import next_page_prediction, predict_next_pages
from cartwake.models.propensity import predict_orders, session_order_propensity
from cartwake.models.recommendations import product_recommendations, recommend_products
from cartwake.models.returning import predict_returns, user_return_prediction
from cartwake.models.segments import user_segments
from cartwake.operators.skew import HOT_ROWS_SETTING
from cartwake.plans.ads.log import read_clicks
from cartwake.sources.schemas import ACTIONS, BLACKLIST
from cartwake.sources.tables import read_actions, read_table
from tests.support import (
    make_action,
    assert_rows,
    click,
    make_table_df,
    query_rows,
    to_sorted_tuples,
    write_source,
)

HOLDOUT_SECONDS = 14 * 86_400
PRODUCT_CLICK_FILTER = "kind = 'click' AND click_product_id <> -1"


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    assert scores.between(0, 1).all()
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (len(labels) - positives)
    )


def test_order_propensity_ranks_converting_sessions_higher(spark, medium_source):
    result = session_order_propensity(spark, medium_source)
    expected_sql = """
        SELECT session_id, bool_or(kind = 'order') FROM session_actions GROUP BY session_id
        HAVING min(action_ts) >= '2025-03-24'
            AND coalesce(min(action_ts) FILTER (kind = 'order') >= min(action_ts) + INTERVAL 60 SECOND, true)"""
    assert_rows(result.drop("probability"), query_rows(medium_source, expected_sql))
    scored = result.toPandas()
    assert area_under_curve(scored.ordered, scored.probability) >= 0.6


def test_order_propensity_ignores_actions_after_observation_window(spark, small_source):
    actions = read_actions(spark, small_source)
    before = {
        session: probability
        for session, _, probability in to_sorted_tuples(predict_orders(actions))
    }
    late_orders = [
        make_action(session, 3 * HOLDOUT_SECONDS, 6, order_category_ids="1")
        for session in before
    ]
    after = predict_orders(actions.union(make_table_df(spark, ACTIONS, late_orders)))
    assert_rows(
        after,
        [(session, True, probability) for session, probability in before.items()],
        tolerance=1e-6,
    )


def test_return_prediction_ranks_returning_users_higher(spark, medium_source):
    result = user_return_prediction(spark, medium_source)
    expected_sql = """
        SELECT user_id, count(DISTINCT action_day) FILTER (action_day < '2025-03-24') AS active_days,
            bool_or(action_day BETWEEN '2025-03-24' AND '2025-03-30')
        FROM timed_actions GROUP BY user_id HAVING active_days > 0"""
    assert_rows(result.drop("probability"), query_rows(medium_source, expected_sql))
    scored = result.toPandas()
    assert area_under_curve(scored.came_back, scored.probability) >= 0.68


def test_return_prediction_does_not_leak_holdout_data(spark, small_source):
    actions = read_actions(spark, small_source)
    history_only_df = predict_returns(
        actions.where(col("action_time") < "2025-03-24")
    ).drop("came_back")
    assert_rows(
        predict_returns(actions).drop("came_back"),
        to_sorted_tuples(history_only_df),
        tolerance=1e-6,
    )


def test_recommendations_beat_popularity_baseline(spark, medium_source):
    clicks_sql = f"SELECT DISTINCT user_id, click_product_id FROM timed_actions WHERE {PRODUCT_CLICK_FILTER} AND action_day"
    train, holdout = (
        set(query_rows(medium_source, f"{clicks_sql} {op} '2025-03-24'"))
        for op in ("<", ">=")
    )
    users = {user for user, _ in train}
    popularity = (
        pd.Series([product for _, product in train]).value_counts().sort_index()
    )
    ranked_products = popularity.sort_values(
        ascending=False, kind="stable"
    ).index.tolist()
    baseline = {
        (user, item)
        for user in users
        for item in [p for p in ranked_products if (user, p) not in train][:10]
    }
    result = product_recommendations(spark, medium_source).toPandas()
    recommended = set(zip(result.user_id, result.product_id))
    assert len(recommended) == len(result) == len(baseline) and not recommended & train
    assert len(recommended & holdout) > 1.2 * len(baseline & holdout)


def test_recommends_all_unseen_products_for_small_catalog(spark):
    interactions = [
        (1, 1, 10),
        (1, 1, 11),
        (1, 2, 20),
        (2, 1, 10),
        (3, 2, 20),
        (4, 2, 20),
    ]
    rows = [
        make_action(user_id=user, **click(category, product))
        for user, category, product in interactions
    ]
    rows.append(make_action(seconds=HOLDOUT_SECONDS, user_id=5, **click(1, 99)))
    result = recommend_products(make_table_df(spark, ACTIONS, rows)).drop("score")
    assert_rows(
        result, [(2, 1, 20), (2, 2, 11), (3, 1, 10), (3, 2, 11), (4, 1, 10), (4, 2, 11)]
    )


@pytest.mark.parametrize("categories", [[4], [4, 4, 9]])
def test_segments_handle_fewer_distinct_points_than_clusters(
    spark, tmp_path, categories
):
    rows = [
        make_action(user_id=user, **click(category))
        for user, category in enumerate(categories)
    ]
    result = user_segments(spark, write_source(tmp_path, user_visit_action=rows))
    assert_rows(
        result.drop("segment"), [(user, 1, 0.0) for user in range(len(categories))]
    )


@pytest.mark.parametrize("source", ["small_source", "medium_source"])
def test_segment_clustering_converges(spark, request, source):
    source = request.getfixturevalue(source)
    result = user_segments(spark, source).toPandas().set_index("user_id").sort_index()
    clicks = pd.DataFrame(
        query_rows(
            source,
            "SELECT user_id, click_category_id FROM typed_actions WHERE kind = 'click'",
        )
    )
    counts = pd.crosstab(clicks[0], clicks[1])
    features = counts.div(counts.sum(axis=1), axis=0)
    centroids = features.groupby(result.segment).mean()
    distances = ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_distances = distances[
        np.arange(len(features)), centroids.index.get_indexer(result.segment)
    ]
    assert (
        result.click_count.to_dict() == counts.sum(axis=1).to_dict()
        and result.segment.between(0, 7).all()
    )
    assert np.allclose(result.squared_distance, assigned_distances, atol=1e-9)
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.98
    assert (
        assigned_distances.sum()
        <= 0.85 * ((features - features.mean()) ** 2).to_numpy().sum()
    )


def test_next_page_accuracy_is_comparable_to_most_frequent_baseline(
    spark, medium_source
):
    holdout = """
        SELECT lag(page_id, 2) OVER session AS previous, lag(page_id) OVER session, page_id FROM session_steps
        WINDOW session AS (PARTITION BY session_id ORDER BY step)
        QUALIFY previous IS NOT NULL AND action_ts >= '2025-03-24'"""
    baseline = "SELECT page_id, mode(next_page) FROM session_steps WHERE action_ts < '2025-03-24' GROUP BY ALL"
    holdout, baseline = query_rows(medium_source, holdout), dict(
        query_rows(medium_source, baseline)
    )
    result = to_sorted_tuples(next_page_prediction(spark, medium_source))
    predicted = {(previous, current): page for previous, current, _, page, _ in result}
    hits = sum(row[4] for row in result)
    assert sum(row[2] for row in result) == len(holdout)
    assert hits == sum(
        predicted[previous, current] == page for previous, current, page in holdout
    )
    assert hits >= 0.98 * sum(
        baseline.get(current) == page for _, current, page in holdout
    )


def test_next_page_model_uses_previous_page_with_backoff(spark):
    def make_session(session_id: str, start: int, pages: list[int]) -> list[dict]:
        return [
            make_action(session_id, start + step, page)
            for step, page in enumerate(pages)
        ]

    rows = [
        row
        for i in range(200)
        for row in make_session(f"a{i}", 0, [1, 3, 4] if i % 5 < 3 else [2, 3, 5])
    ]
    rows += (
        make_session("x", HOLDOUT_SECONDS, [2, 3, 5])
        + make_session("y", HOLDOUT_SECONDS, [9, 3, 5])
        + make_session("z", HOLDOUT_SECONDS, [9, 8, 3])
    )
    assert_rows(
        predict_next_pages(make_table_df(spark, ACTIONS, rows)),
        [(2, 3, 1, 5, 1), (9, 3, 1, 4, 0), (9, 8, 1, 3, 1)],
    )


def test_keyword_model_meets_minimum_accuracy(spark, medium_source):
    result = keyword_category_model(spark, medium_source)
    labels_sql = """
        SELECT keyword, (
            SELECT first(click_category_id ORDER BY action_ts, click_category_id) FROM session_actions click
            WHERE kind = 'click' AND session_id = search.session_id
                AND date_diff('second', search.action_ts, click.action_ts) BETWEEN 1 AND 60
        ) FROM searches search WHERE action_ts >= '2025-03-24'"""
    holdout = pd.DataFrame(
        query_rows(medium_source, labels_sql), columns=["keyword", "label"]
    ).dropna()
    predicted = {row.keyword: row.predicted_category for row in result.collect()}
    expected = [
        (
            keyword,
            len(labels),
            predicted[keyword],
            int((labels == predicted[keyword]).sum()),
        )
        for keyword, labels in holdout.groupby("keyword").label
    ]
    assert_rows(result, expected)
    assert sum(row[3] for row in expected) >= 0.6 * len(holdout)


def test_unseen_keyword_is_classified_by_known_tokens(spark):
    searches = [
        (0, "lamp", 1),
        (0, "red lamp", 1),
        (0, "red sofa", 2),
        (0, "sofa", 2),
        (0, "bed", 2),
    ]
    searches += [(HOLDOUT_SECONDS, "Tall Lamp ", 1), (HOLDOUT_SECONDS, "unheard of", 7)]
    rows = [
        make_action(f"s{n}", start, search_keyword=keyword)
        for n, (start, keyword, _) in enumerate(searches)
    ]
    rows += [
        make_action(f"s{n}", start + 5, **click(category))
        for n, (start, _, category) in enumerate(searches)
    ]
    assert_rows(
        classify_keywords(make_table_df(spark, ACTIONS, rows)),
        [("tall lamp", 1, 1, 1), ("unheard of", 1, 2, 0)],
    )


def test_fraud_scores_rank_blacklisted_users_higher(spark, medium_source):
    result = click_fraud_scores(spark, medium_source)
    expected_sql = "SELECT user_id, count(*), user_id IN (FROM ad_blacklist) FROM ad_clicks GROUP BY user_id"
    assert_rows(result.drop("fraud_score"), query_rows(medium_source, expected_sql))
    scored = result.toPandas()
    assert area_under_curve(scored.listed, scored.fraud_score) >= 0.9


def test_fraud_score_does_not_leak_users_own_label(spark, small_source):
    clicks = read_clicks(spark, small_source)
    blacklist = read_table(spark, small_source, BLACKLIST)
    user = score_users(clicks, blacklist).where("listed").orderBy("user_id").first()
    rescored_df = score_users(clicks, blacklist.where(col("user_id") != user.user_id))
    assert rescored_df.where(
        col("user_id") == user.user_id
    ).first().fraud_score == pytest.approx(user.fraud_score)


def test_forecast_beats_mean_baseline(spark, medium_source):
    result = ad_click_forecast(spark, medium_source)
    history_sql = "SELECT area, count(*) FROM ad_clicks WHERE event_day BETWEEN '2025-03-24' AND '2025-03-29' GROUP BY area"
    actuals_sql = f"""
        SELECT area, hour_start, count(ms)
        FROM (
            FROM ({history_sql}), range(TIMESTAMP '2025-03-30', TIMESTAMP '2025-03-31', INTERVAL 1 HOUR) AS day(hour_start)
        )
        LEFT JOIN (SELECT *, date_trunc('hour', event_time) AS hour_start FROM ad_clicks) USING (area, hour_start)
        GROUP BY ALL"""
    assert_rows(result.drop("forecast_clicks"), query_rows(medium_source, actuals_sql))
    hourly = result.toPandas()
    baseline = hourly.area.map(dict(query_rows(medium_source, history_sql))) / 144
    assert (hourly.forecast_clicks - hourly.actual_clicks).abs().sum() <= 0.85 * (
        baseline - hourly.actual_clicks
    ).abs().sum()


def test_forecast_does_not_leak_target_day(spark, small_source):
    clicks = read_clicks(spark, small_source)
    history_only_df = forecast_clicks(
        clicks.where("event_day < '2025-03-29'"), "2025-03-29"
    ).drop("actual_clicks")
    assert_rows(
        forecast_clicks(clicks, "2025-03-29").drop("actual_clicks"),
        to_sorted_tuples(history_only_df),
    )


def test_injected_bot_sessions_get_highest_anomaly_scores(spark, medium_source):
    rng = random.Random(0)
    bot_actions = [make_action("racer", step // 4, step % 7 + 1) for step in range(20)]
    bot_actions += [
        make_action("wanderer", step * 30, rng.randrange(1, 30)) for step in range(20)
    ]
    scores = score_sessions(
        read_actions(spark, medium_source).union(
            make_table_df(spark, ACTIONS, bot_actions)
        )
    ).toPandas()
    scores = scores.set_index("session_id")
    assert (
        len(scores)
        == 2
        + query_rows(
            medium_source, "SELECT count(DISTINCT session_id) FROM session_actions"
        )[0][0]
    )
    assert scores.anomaly_score.rank(pct=True)[["racer", "wanderer"]].min() > 0.98
    assert scores.main_reason[["racer", "wanderer"]].tolist() == ["pace", "moves"]
