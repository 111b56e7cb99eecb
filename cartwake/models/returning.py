"""User retention prediction."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    datediff,
    explode,
    lit,
    log1p,
    when,
)

from cartwake.jobs import job
from cartwake.models.logistic import fit_logistic_regression
from cartwake.operators.actions import timed_actions
from cartwake.settings import HOLDOUT_START
from cartwake.sources.tables import read_actions
from cartwake.workspace import materialize


def predict_returns(
    actions: DataFrame, holdout_start: str = HOLDOUT_START, days: int = 7
) -> DataFrame:
    """Predict the probability that each user with history is active in the ``days`` starting at ``holdout_start``.

    The model is trained on a snapshot from ``days`` earlier, so that its label window ends before the holdout.
    """
    scoring_date = date.fromisoformat(holdout_start)
    training_date = scoring_date - timedelta(days=days)
    user_days = timed_actions(actions).select("user_id", "action_day").distinct()
    days_ago = datediff("as_of", "action_day")
    snapshots = materialize(
        user_days.withColumn("as_of", explode(lit([training_date, scoring_date])))
        .groupBy("user_id", "as_of")
        .agg(
            count_if(days_ago > 0).alias("active_days"),
            F.min(when(days_ago > 0, days_ago)).alias("days_away"),
            count_if(days_ago.between(1, days)).alias("recent_days"),
            count_if(days_ago.between(days + 1, 2 * days)).alias("earlier_days"),
            bool_or(days_ago.between(1 - days, 0)).alias("came_back"),
        )
        .where(col("active_days") > 0)
    )
    features = [log1p(name) for name in ("days_away", "recent_days", "earlier_days")]
    probability = fit_logistic_regression(
        snapshots.where(col("as_of") == training_date), col("came_back"), features
    )
    scoring_df = snapshots.where(col("as_of") == scoring_date)
    return scoring_df.select(
        "user_id", "active_days", "came_back", probability.alias("probability")
    )


@job
def user_return_prediction(
    spark: SparkSession, source: str, holdout_start: str = HOLDOUT_START, days: int = 7
) -> DataFrame:
    """Predict which existing users will return in the next week."""
    return predict_returns(read_actions(spark, source), holdout_start, days)
