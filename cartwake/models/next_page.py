"""Next-page prediction from a session's last two pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, when, zeroifnull

from cartwake.functions.columns import sum_if
from cartwake.functions.times import start_of_day
from cartwake.jobs import job
from cartwake.operators.actions import ordered_sessions
from cartwake.operators.ranking import first_row_per_group, most_frequent_value
from cartwake.settings import HOLDOUT_START
from cartwake.sources.tables import read_actions
from cartwake.workspace import materialize

CONTEXT_COLUMNS = ["previous_page", "current_page"]

# Weight of the first-order transition probabilities, as a pseudo-count, when smoothing a two-page context.
PRIOR_CASES = 50


def count_page_trigrams(actions: DataFrame, holdout_start: str) -> DataFrame:
    """Count the ``cases`` of each page trigram, grouped by how many of its views precede the holdout (``known``)."""
    trigrams = ordered_sessions(actions, lookahead=2).lead(
        current_page=("page_id", 1),
        next_page=("page_id", 2),
        current_ts=("action_ts", 1),
        next_ts=("action_ts", 2),
    )
    ts_columns = ("action_ts", "current_ts", "next_ts")
    train_views = sum(
        when(col(name) < start_of_day(holdout_start), 1).otherwise(0)
        for name in ts_columns
    )
    return (
        trigrams.weighted()
        .groupBy(
            col("page_id").alias("previous_page"),
            "current_page",
            "next_page",
            train_views.alias("known"),
        )
        .agg(F.sum("weight").alias("cases"))
    )


def predict_next_pages(
    actions: DataFrame, holdout_start: str = HOLDOUT_START
) -> DataFrame:
    """Return the case count, predicted page and number of correct predictions for each holdout context.

    The model is a second-order Markov chain smoothed towards the first-order chain. It backs off to the first-order
    chain for an unseen context, and to the most frequent page for an unseen page.
    """
    trigrams = materialize(count_page_trigrams(actions, holdout_start))
    train_views = col("known")
    bigrams = (
        trigrams.where(train_views >= 2)
        .groupBy(*CONTEXT_COLUMNS)
        .agg(F.sum("cases"))
        .toDF("current_page", "next_page", "moves")
    )
    probability = col("moves") / F.sum("moves").over(Window.partitionBy("current_page"))
    transitions = bigrams.withColumn("prior", PRIOR_CASES * probability)
    test_df = trigrams.where((train_views < 3) & col("next_page").isNotNull())

    top_transitions = first_row_per_group(
        transitions, ["current_page"], [desc("moves"), "next_page"]
    )
    candidates = trigrams.where(train_views == 3).join(
        transitions, ["current_page", "next_page"]
    )
    backoff_candidates = (
        test_df.select(*CONTEXT_COLUMNS)
        .distinct()
        .join(top_transitions, "current_page")
    )
    candidates = candidates.unionByName(backoff_candidates, allowMissingColumns=True)
    best = first_row_per_group(
        candidates,
        CONTEXT_COLUMNS,
        [desc(zeroifnull("cases") + col("prior")), "next_page"],
    )
    fallback = most_frequent_value(
        trigrams.where(train_views >= 1), "previous_page", F.sum("cases")
    )

    predicted_page = coalesce("chosen_page", fallback).alias("predicted_page")
    return (
        test_df.join(
            best.select(*CONTEXT_COLUMNS, col("next_page").alias("chosen_page")),
            CONTEXT_COLUMNS,
            "left",
        )
        .select("*", predicted_page)
        .groupBy(*CONTEXT_COLUMNS, "predicted_page")
        .agg(
            F.sum("cases").alias("cases"),
            sum_if(col("next_page") == col("predicted_page"), "cases").alias("hits"),
        )
        .select(*CONTEXT_COLUMNS, "cases", "predicted_page", "hits")
    )


@job
def next_page_prediction(
    spark: SparkSession, source: str, holdout_start: str = HOLDOUT_START
) -> DataFrame:
    """Train a model that predicts a session's next page from its last two, and evaluate it on the holdout period."""
    return predict_next_pages(read_actions(spark, source), holdout_start)
