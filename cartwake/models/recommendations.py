"""Product recommendations from a mixture model of category affinity and product popularity.

The model assumes a user picks a category by their own affinity, then a product within it by overall popularity.
Affinity is the user's historical category distribution, smoothed towards the global one when history is sparse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    count,
    desc,
    explode,
    lit,
    min_by,
    pmod,
    struct,
    zeroifnull,
)

from cartwake.functions.actions import NO_ID, is_product_click
from cartwake.functions.times import start_of_day
from cartwake.jobs import job
from cartwake.operators.actions import timed_actions
from cartwake.operators.ordered import number_rows
from cartwake.operators.partitions import repartition_by_keys
from cartwake.operators.ranking import top_rows_per_group
from cartwake.operators.skew import (
    find_hot_keys,
    repeat_rows,
    salted_join,
    shuffled_join,
)
from cartwake.settings import HOLDOUT_START
from cartwake.sources.tables import read_actions
from cartwake.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# Weight of the global category distribution, as a pseudo-count of products, when smoothing a user's affinity.
PRIOR_PRODUCTS = 10

# Sentinel category for the global product ranking. No click can have this category ID.
_GLOBAL_CATEGORY_ID = NO_ID


def recommend_products(
    actions: DataFrame, holdout_start: str = HOLDOUT_START, limit: int = 10
) -> DataFrame:
    """Return the top ``limit`` products for each user, excluding those they have already clicked.

    Within a category the model ranks by popularity alone, so the only candidates are the top unseen products in the
    user's categories and in the global ranking. Scoring these gives the same result as scoring the full catalogue.
    """
    clicks = timed_actions(actions.where(is_product_click())).where(
        col("action_ts") < start_of_day(holdout_start)
    )
    grouped = clicks.groupBy("user_id", col("click_product_id").alias("product_id"))
    seen, seen_count = materialize_with_count(
        grouped.agg(F.min("click_category_id").alias("category"))
    )
    products, product_count = materialize_with_count(_compute_product_stats(seen))
    exploded = products.withColumns(
        {
            "category": explode(array("category", lit(_GLOBAL_CATEGORY_ID))),
            "obscurity": -col("users"),
        }
    )
    hot_categories = find_hot_keys(exploded, "category", row_count=product_count)
    rankings = materialize(
        number_rows(
            exploded, ["category"], ["obscurity", "product_id"], "place", hot_categories
        )
    )

    affinities = _compute_ranking_weights(seen, products, seen_count).withColumn(
        "depth", col("seen") + limit
    )
    affinities, metrics = materialize_with_metrics(
        affinities, offers=zeroifnull(F.sum("depth"))
    )
    candidate_ranks = repeat_rows(affinities, "depth", "place")
    hot_ranks = find_hot_keys(
        candidate_ranks, "category", "place", row_count=seen_count
    )
    candidates = shuffled_join(candidate_ranks, rankings, hot_ranks, metrics["offers"])
    scored = candidates.select(
        "user_id", "product_id", (col("weight") * col("users")).alias("score")
    )
    # Salt users who have seen much of the catalogue, so that their ranking is split across several tasks.
    salt = pmod(
        F.hash("product_id"),
        find_hot_keys(seen, "user_id", row_count=seen_count).salts(),
    )
    salted = scored.unionByName(
        seen.drop("category"), allowMissingColumns=True
    ).withColumn("part", salt)
    unseen = (
        repartition_by_keys(
            salted, "user_id", "part", row_count=metrics["offers"] + seen_count
        )
        .groupBy("user_id", "part", "product_id")
        .agg(
            F.max("score").alias("score"),
            bool_and(col("score").isNotNull()).alias("is_new"),
        )
        .where("is_new")
    )
    order_by = [desc("score"), "product_id"]
    top_per_salt = top_rows_per_group(unseen, ["user_id", "part"], order_by, limit)
    top_per_user = top_rows_per_group(
        top_per_salt.drop("rank"), ["user_id"], order_by, limit
    )
    return top_per_user.select("user_id", "rank", "product_id", "score")


def _compute_product_stats(seen: DataFrame) -> DataFrame:
    """Return each product's number of ``users`` and the ``category`` under which most of them clicked it."""
    top_category = min_by("category", struct(-col("count"), "category"))
    counts = seen.groupBy("product_id", "category").count()
    return counts.groupBy("product_id").agg(
        top_category.alias("category"), F.sum("count").alias("users")
    )


def _compute_ranking_weights(
    seen: DataFrame, products: DataFrame, seen_count: int
) -> DataFrame:
    """Return the ``seen`` product count and popularity ``weight`` per user and ranking (category or global)."""
    enriched = salted_join(
        seen.drop("category"),
        products,
        find_hot_keys(seen, "product_id", row_count=seen_count),
    )
    counts = enriched.withColumn(
        "category", explode(array("category", lit(_GLOBAL_CATEGORY_ID)))
    )
    counts, row_count = materialize_with_count(
        counts.groupBy("user_id", "category").agg(count("*").alias("seen"))
    )
    category_totals = products.groupBy("category").agg(F.sum("users").alias("volume"))
    weight = zeroifnull(col("seen") / col("volume")) + PRIOR_PRODUCTS / max(
        seen_count, 1
    )
    joined = salted_join(
        counts,
        category_totals,
        find_hot_keys(counts, "category", row_count=row_count),
        "left",
    )
    return joined.select(*counts.columns, weight.alias("weight"))


@job
def product_recommendations(
    spark: SparkSession,
    source: str,
    holdout_start: str = HOLDOUT_START,
    products: int = 10,
) -> DataFrame:
    """Recommend unseen products to each user, based on the click history of all users."""
    return recommend_products(read_actions(spark, source), holdout_start, products)
