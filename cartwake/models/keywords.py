"""Classification of search keywords into product categories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_union,
    coalesce,
    col,
    count,
    desc,
    explode,
    min_by,
    struct,
    when,
)

from cartwake.functions.actions import is_click
from cartwake.functions.columns import sum_if
from cartwake.functions.times import start_of_day
from cartwake.jobs import job
from cartwake.operators.actions import session_actions
from cartwake.operators.ranking import first_row_per_group, most_frequent_value
from cartwake.operators.skew import find_hot_keys, salted_join
from cartwake.plans.search.keywords import match_searches_to_clicks
from cartwake.settings import HOLDOUT_START
from cartwake.sources.tables import read_actions
from cartwake.workspace import materialize_with_count

# Pseudo-count added to the denominator of each term's precision, so that rare terms get less weight.
VOTE_SMOOTHING = 2


def _explode_terms(df: DataFrame) -> DataFrame:
    """Explode each keyword into one row per distinct ``term``: its tokens and the full keyword."""
    tokens = array_remove(F.split("keyword", r"[^\p{L}\p{M}\p{N}]+"), "")
    return df.withColumn("term", explode(array_union(tokens, array("keyword"))))


def learn_term_weights(examples: DataFrame) -> DataFrame:
    """Return each term's most frequent ``category`` and ``vote`` weight, given ``cases`` per keyword and category."""
    counts = (
        _explode_terms(examples)
        .groupBy("term", "category")
        .agg(F.sum("cases").alias("cases"))
    )
    precision = F.max("cases") / (F.sum("cases") + VOTE_SMOOTHING)
    top_category = min_by("category", struct(-col("cases"), "category"))
    # Squaring lets one high-precision term outweigh several ambiguous ones.
    return counts.groupBy("term").agg(
        top_category.alias("category"), (precision * precision).alias("vote")
    )


def classify_keywords(
    actions: DataFrame, holdout_start: str = HOLDOUT_START
) -> DataFrame:
    """Return each holdout keyword's count of searches with a click, predicted category and correct prediction count.

    The prediction is a weighted vote of the keyword's terms, so an unseen keyword is classified by its known tokens.
    A keyword with no known terms falls back to the most clicked category.
    """
    cutoff = start_of_day(holdout_start)
    split = when(col("action_ts") >= cutoff, "test").when(
        col("match.action_ts") < cutoff, "train"
    )
    matched = match_searches_to_clicks(actions).dropna(subset="match")
    grouped = matched.groupBy(
        split.alias("purpose"),
        "keyword",
        col("match.click_category_id").alias("category"),
    )
    labelled_df, row_count = materialize_with_count(
        grouped.agg(F.sum("weight").alias("cases"))
    )
    test_df = labelled_df.where(col("purpose") == "test")

    test_terms = _explode_terms(test_df.select("keyword").distinct())
    term_weights = learn_term_weights(labelled_df.where(col("purpose") == "train"))
    votes = salted_join(
        test_terms, term_weights, find_hot_keys(test_terms, "term", row_count=row_count)
    )
    vote_totals = votes.groupBy("keyword", col("category").alias("elected")).agg(
        F.sum("vote").alias("votes")
    )
    predictions = first_row_per_group(
        vote_totals, ["keyword"], [desc(F.round("votes", 9)), "elected"]
    )
    train_clicks = session_actions(actions.where(is_click())).where(
        col("action_ts") < cutoff
    )
    fallback = most_frequent_value(train_clicks, "click_category_id", count("*"))
    return (
        test_df.join(predictions, "keyword", "left")
        .withColumn("predicted_category", coalesce("elected", fallback))
        .groupBy("keyword", "predicted_category")
        .agg(
            F.sum("cases").alias("cases"),
            sum_if(col("category") == col("predicted_category"), "cases").alias("hits"),
        )
        .select("keyword", "cases", "predicted_category", "hits")
    )


@job
def keyword_category_model(
    spark: SparkSession, source: str, holdout_start: str = HOLDOUT_START
) -> DataFrame:
    """Train a keyword-to-category classifier on post-search clicks and evaluate it on the holdout period."""
    return classify_keywords(read_actions(spark, source), holdout_start)
