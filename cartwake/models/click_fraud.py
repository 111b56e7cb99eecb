"""Score users for click fraud by how closely their ad clicks resemble those of blacklisted users."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, log, pmod, when, xxhash64

from cartwake.functions.columns import sum_if
from cartwake.functions.times import HOUR_SECONDS, period_number
from cartwake.jobs import job
from cartwake.models.logistic import fit_logistic_regression
from cartwake.parallel import run_concurrently
from cartwake.plans.ads.bans import with_blacklist_flag
from cartwake.plans.ads.log import read_clicks
from cartwake.sources.schemas import BLACKLIST
from cartwake.sources.tables import read_table
from cartwake.workspace import materialize

CLICK_DIMENSIONS = ("ad_id", "city", "event_day", "hour")
NIGHT_END_HOUR = 6


def build_user_click_features(clicks: DataFrame) -> DataFrame:
    """Compute each user's total and night clicks, plus the distinct count and top-value click count per dimension."""
    clicks_with_hour = clicks.withColumn(
        "hour", period_number("event_time", HOUR_SECONDS)
    )
    dimension_counts = clicks_with_hour.groupingSets(
        [("user_id", dim) for dim in CLICK_DIMENSIONS], "user_id", *CLICK_DIMENSIONS
    ).count()
    return dimension_counts.groupBy("user_id").agg(
        sum_if(col("hour").isNotNull(), "count").alias("click_count"),
        sum_if(col("hour") % 24 < NIGHT_END_HOUR, "count").alias("night_clicks"),
        *(count(dim).alias(f"distinct_{dim}") for dim in CLICK_DIMENSIONS),
        *(
            F.max(when(col(dim).isNotNull(), col("count"))).alias(f"top_{dim}")
            for dim in CLICK_DIMENSIONS
        ),
    )


def score_users(clicks: DataFrame, blacklist: DataFrame, folds: int = 3) -> DataFrame:
    """Predict each user's out-of-fold probability of being blacklisted.

    Folds are assigned by hashing the features rather than the user id, so scores do not depend on ids and users with
    identical features cannot leak labels across folds.
    """
    user_features = build_user_click_features(clicks)
    fold = pmod(xxhash64(*user_features.drop("user_id").columns), folds)
    users = materialize(
        with_blacklist_flag(user_features.withColumn("fold", fold), blacklist)
    )
    features = [
        log("click_count"),
        col("night_clicks") / col("click_count"),
        *(
            log(f"{metric}_{dim}")
            for metric in ("distinct", "top")
            for dim in CLICK_DIMENSIONS
        ),
    ]

    def score_fold(holdout_fold: int) -> Column:
        probability = fit_logistic_regression(
            users.where(col("fold") != holdout_fold), col("listed"), features
        )
        return when(col("fold") == holdout_fold, probability)

    scores = run_concurrently(
        clicks.sparkSession,
        *(partial(score_fold, holdout_fold) for holdout_fold in range(folds)),
    )
    return users.select(
        "user_id", "click_count", "listed", coalesce(*scores).alias("fraud_score")
    )


@job
def click_fraud_scores(spark: SparkSession, source: str, folds: int = 3) -> DataFrame:
    """Train a click fraud classifier on blacklist labels and score every user with ad clicks."""
    return score_users(
        read_clicks(spark, source), read_table(spark, source, BLACKLIST), folds
    )
