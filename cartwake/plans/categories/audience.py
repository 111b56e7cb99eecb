"""Category audiences: exact demographic breakdowns and approximate distinct counts from bounded-size sketches."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    sequence,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    when,
)

from cartwake.functions.actions import is_click
from cartwake.functions.labels import UNKNOWN, age_band, normalize_profile_field
from cartwake.jobs import job
from cartwake.operators.actions import timed_actions
from cartwake.operators.ordered import number_rows
from cartwake.operators.skew import find_hot_keys
from cartwake.sinks.targets import open_target
from cartwake.sources.schemas import USERS
from cartwake.sources.tables import read_actions, read_table
from cartwake.workspace import materialize_with_count

DEMOGRAPHIC_COLUMNS = ("gender", "age_band", "professional")
TOTAL_LABEL = "ALL"
SKETCH_TABLE = "daily_category_audience"

# A sketch size of 2 ** 14 keeps the standard error below 1%.
SKETCH_SIZE_LOG2 = 14

_SKETCHES_PER_BLOCK = 32


def normalize_user_attributes(users: DataFrame) -> DataFrame:
    """Return each user's demographic attributes as normalized labels."""
    return users.select(
        "user_id",
        normalize_profile_field("gender").alias("gender"),
        age_band("age").alias("age_band"),
        normalize_profile_field("professional").alias("professional"),
    )


def build_audience_cube(actions: DataFrame, users: DataFrame) -> DataFrame:
    """Count clicks and distinct users per category for every grouping set of the three demographic columns.

    Within a category, each user belongs to exactly one finest-grain cell, so user counts are additive like clicks.
    """
    user_counts = (
        actions.where(is_click()).groupBy("click_category_id", "user_id").count()
    )
    base_cells = (
        user_counts.join(normalize_user_attributes(users), "user_id", "left")
        .fillna(UNKNOWN, list(DEMOGRAPHIC_COLUMNS))
        .groupBy("click_category_id", *DEMOGRAPHIC_COLUMNS)
        .agg(F.sum("count").alias("click_count"), count("*").alias("users"))
    )
    grouping_sets = [
        ("click_category_id", *dims)
        for size in range(4)
        for dims in combinations(DEMOGRAPHIC_COLUMNS, size)
    ]
    return (
        base_cells.groupingSets(
            grouping_sets, "click_category_id", *DEMOGRAPHIC_COLUMNS
        )
        .agg(F.sum("click_count").alias("click_count"), F.sum("users").alias("users"))
        .fillna(TOTAL_LABEL, list(DEMOGRAPHIC_COLUMNS))
    )


def build_daily_audience_sketches(actions: DataFrame) -> DataFrame:
    """Return the click count and a HyperLogLog sketch of user IDs per day and category."""
    return (
        timed_actions(actions.where(is_click()))
        .groupBy("action_day", "click_category_id")
        .agg(
            count("*").alias("click_count"),
            hll_sketch_agg("user_id", SKETCH_SIZE_LOG2).alias("sketch"),
        )
    )


def estimate_rolling_weekly_audiences(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day distinct users per category, using only the daily sketches."""
    is_same_day = col("age") == 0
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(6))))
        .groupBy(date_add("action_day", "age").alias("action_day"), "click_category_id")
        .agg(
            F.max(when(is_same_day, col("click_count"))).alias("click_count"),
            F.max(when(is_same_day, hll_sketch_estimate("sketch"))).alias(
                "approx_users_1d"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_users_7d"),
        )
        .where(col("click_count").isNotNull())
    )


def estimate_audience_overlaps(actions: DataFrame) -> DataFrame:
    """Estimate the audience union and intersection sizes for every pair of categories, using theta sketches.

    No user-level join is needed: after the scan, the cost is one sketch comparison per output row. Sketches are grouped
    into blocks and paired after the blocks are joined, so each is shuffled once per block rather than once per pair.
    """
    clicks_by_category = actions.where(is_click()).groupBy(
        col("click_category_id").alias("category")
    )
    sketches, row_count = materialize_with_count(
        clicks_by_category.agg(
            theta_sketch_agg("user_id", SKETCH_SIZE_LOG2).alias("sketch")
        )
    )
    category_ids = sketches.select("category")
    numbered_categories = number_rows(
        category_ids,
        [],
        ["category"],
        "place",
        find_hot_keys(category_ids, row_count=row_count),
    )
    block_id = ceil(col("place") / _SKETCHES_PER_BLOCK).alias("tile")
    blocks = (
        numbered_categories.join(sketches, "category")
        .groupBy(block_id)
        .agg(collect_list(struct("category", "sketch")))
    )
    lower_blocks = blocks.toDF("tile", "lower")
    higher_blocks = blocks.toDF("tile", "higher").withColumn(
        "tile", explode(sequence(lit(1), "tile"))
    )
    pairs = (
        lower_blocks.join(higher_blocks, "tile")
        .select("higher", inline("lower").alias("category_a", "other"))
        .select("category_a", "other", inline("higher"))
    )
    union_size = theta_sketch_estimate(theta_union("sketch", "other", SKETCH_SIZE_LOG2))
    intersection_size = theta_sketch_estimate(theta_intersection("sketch", "other"))
    return pairs.where("category_a < category").select(
        "category_a",
        col("category").alias("category_b"),
        union_size.alias("approx_either"),
        least(intersection_size, union_size).alias("approx_both"),
    )


@job
def audience_category_cube(spark: SparkSession, source: str) -> DataFrame:
    """Break down each category's clicks and users by gender, age band and occupation, with all subtotals."""
    return build_audience_cube(
        read_actions(spark, source), read_table(spark, source, USERS)
    )


@job
def approx_rolling_active_users(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Store a HyperLogLog sketch per day and category, and use them to estimate daily and seven-day distinct users."""
    sketches = build_daily_audience_sketches(read_actions(spark, source))
    return estimate_rolling_weekly_audiences(
        open_target(spark, target).replace(SKETCH_TABLE, sketches)
    )


@job
def approx_category_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Estimate how many users each pair of categories has in common."""
    return estimate_audience_overlaps(read_actions(spark, source))
