"""Hourly ad click forecasting."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    lit,
    posexplode,
    when,
    zeroifnull,
)

from cartwake.functions.times import (
    HOUR_SECONDS,
    period_number,
    add_seconds,
    start_of_day,
)
from cartwake.jobs import job
from cartwake.plans.ads.log import read_clicks
from cartwake.workspace import materialize_with_metrics

HOURS = range(24)

# Weight of the global hourly distribution, in pseudo-clicks, when smoothing an area's own distribution.
PRIOR_CLICKS = 5_000


def forecast_clicks(clicks: DataFrame, day: str, history_days: int = 6) -> DataFrame:
    """Return forecast and actual clicks for every hour of ``day``, for each area with history.

    The forecast is the area's mean daily volume times its hourly distribution, smoothed towards the global one.
    """
    days_ago = datediff(lit(date.fromisoformat(day)), "event_day")
    hour = (period_number("event_time", HOUR_SECONDS) % len(HOURS)).alias("hour")
    counts = (
        clicks.where(days_ago.between(0, history_days))
        .groupBy("area", hour)
        .agg(
            count_if(days_ago > 0).alias("past"),
            count_if(days_ago == 0).alias("actual_clicks"),
        )
    )
    counts, metrics = materialize_with_metrics(
        counts,
        **{f"hour_{h}": F.sum(when(col("hour") == h, col("past"))) for h in HOURS},
    )
    global_counts = [(metrics[f"hour_{h}"] or 0) + 1 for h in HOURS]
    global_shares = lit([count / sum(global_counts) for count in global_counts])

    areas = (
        counts.groupBy("area")
        .agg(F.sum("past").alias("volume"))
        .where(col("volume") > 0)
    )
    area_hours = areas.select(
        "*", posexplode(global_shares).alias("hour", "usual_share")
    )
    share = (zeroifnull("past") + PRIOR_CLICKS * col("usual_share")) / (
        col("volume") + PRIOR_CLICKS
    )
    return area_hours.join(counts, ["area", "hour"], "left").select(
        "area",
        add_seconds(start_of_day(day), col("hour") * HOUR_SECONDS).alias("hour_start"),
        zeroifnull("actual_clicks").alias("actual_clicks"),
        (col("volume") / history_days * share).alias("forecast_clicks"),
    )


@job
def ad_click_forecast(
    spark: SparkSession, source: str, day: str = "2025-03-30", history_days: int = 6
) -> DataFrame:
    """Forecast each area's hourly ad clicks for a day from the preceding days, and compare them with actuals."""
    return forecast_clicks(read_clicks(spark, source), day, history_days)
