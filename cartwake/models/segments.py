"""User segmentation by the distribution of clicks across categories."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    from_json,
    greatest,
    inline,
    lit,
    map_from_entries,
    sort_array,
    struct,
    to_json,
    transform,
)
from pyspark.sql.types import StructType

from cartwake.functions.actions import is_click
from cartwake.jobs import job
from cartwake.operators.ordered import number_rows
from cartwake.operators.skew import find_hot_keys, salted_join
from cartwake.sources.tables import read_actions
from cartwake.workspace import materialize, materialize_with_count


def compute_category_shares(actions: DataFrame) -> tuple[DataFrame, int]:
    """Return each clicking user's ``click_count`` and ``mix`` (array of ``(axis, share)``), and the dimension count."""
    counts, row_count = materialize_with_count(
        actions.where(is_click()).groupBy("user_id", "click_category_id").count()
    )
    categories, num_dims = materialize_with_count(
        counts.select("click_category_id").distinct()
    )
    category_index = number_rows(
        categories,
        [],
        categories.columns,
        "place",
        find_hot_keys(categories, row_count=num_dims),
    )
    indexed = salted_join(
        counts,
        category_index,
        find_hot_keys(counts, "click_category_id", row_count=row_count),
    )
    users = indexed.groupBy("user_id").agg(
        F.sum("count").alias("click_count"),
        sort_array(collect_list(struct("place", "count"))).alias("mix"),
    )

    def normalize_entry(entry: Column) -> Column:
        share = entry["count"] / col("click_count")
        return struct(
            (entry["place"] - 1).cast("int").alias("axis"), share.alias("share")
        )

    return users.withColumn("mix", transform("mix", normalize_entry)), num_dims


def _sparse_vector(size: int) -> Column:
    """Convert ``mix`` to a sparse MLlib vector. A JSON round trip is the only way to do so without a Python UDF."""
    fields = {
        "type": lit(0),
        "size": lit(size),
        "indices": col("mix.axis"),
        "values": col("mix.share"),
    }
    vector = struct(*(value.alias(name) for name, value in fields.items())).alias(
        "vector"
    )
    return from_json(to_json(struct(vector)), StructType().add("vector", VectorUDT()))[
        "vector"
    ]


def compute_centroid_distances(assigned: DataFrame) -> DataFrame:
    """Return each user's squared distance to their ``segment`` centroid, iterating only over non-zero dimensions."""
    assigned, user_count = materialize_with_count(
        assigned.select("user_id", "click_count", "mix", "segment")
    )
    totals = (
        assigned.select("segment", inline("mix"))
        .groupBy("segment", "axis")
        .agg(F.sum("share").alias("total"))
    )
    # A user's shares sum to 1, so a segment's shares sum to its user count. The model has one row per centroid.
    centroids = totals.groupBy("segment").agg(
        map_from_entries(collect_list(struct("axis", "total"))).alias("totals"),
        F.sum("total").alias("users"),
        F.sum(col("total") * col("total")).alias("squares"),
    )

    def accumulate_distance(acc: Column, entry: Column) -> Column:
        mean = col("totals")[entry["axis"]] / col("users")
        return acc + entry["share"] * (entry["share"] - 2 * mean)

    distance = aggregate(
        "mix", col("squares") / col("users") / col("users"), accumulate_distance
    )
    return salted_join(
        assigned,
        materialize(centroids),
        find_hot_keys(assigned, "segment", row_count=user_count),
    ).select(
        "user_id",
        "click_count",
        "segment",
        greatest(distance, lit(0.0)).alias("squared_distance"),
    )


def segment_users(actions: DataFrame, segments: int = 8) -> DataFrame:
    """Cluster users with k-means on their share of clicks per category."""
    users, num_dims = compute_category_shares(actions)
    if num_dims == 0 or segments == 1:
        return compute_centroid_distances(users.withColumn("segment", lit(0)))
    users = materialize(users.withColumn("features", _sparse_vector(num_dims)))
    model = KMeans(
        k=segments, seed=0, maxIter=50, tol=1e-3, predictionCol="segment"
    ).fit(users)
    return compute_centroid_distances(model.transform(users))


@job
def user_segments(spark: SparkSession, source: str, segments: int = 8) -> DataFrame:
    """Cluster users into segments by the distribution of their clicks across categories."""
    return segment_users(read_actions(spark, source), segments)
