"""Build a denormalized table of all actions that analysts can query without joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    lit,
    pmod,
    posexplode,
    substring_index,
    when,
    xxhash64,
)

from cartwake.functions.actions import NO_ID
from cartwake.functions.columns import integer_quotient
from cartwake.functions.times import parse_time, utc_day
from cartwake.jobs import job
from cartwake.operators.partitions import task_count
from cartwake.operators.skew import find_hot_keys
from cartwake.sinks.targets import open_target
from cartwake.sources.schemas import CITIES, PRODUCTS, USERS
from cartwake.sources.tables import read_actions, read_table
from cartwake.workspace import materialize, materialize_with_metrics

MART_TABLE = "action_mart"


def _assign_write_tasks(actions: DataFrame) -> tuple[DataFrame, int]:
    """Add ``action_day`` and a write ``task`` id to the actions, and return them with the number of tasks.

    Rows are range-partitioned by day into evenly sized tasks, so small days produce few files and large days span many
    tasks. A user's actions in the same hour are co-located for better compression, unless the user is a hot key.
    """
    with_day = actions.select(
        utc_day(parse_time("action_time")).alias("action_day"), "*"
    )
    row_offset = F.sum("count").over(Window.orderBy("day")) - col("count")
    day_counts = (
        with_day.groupBy(col("action_day").alias("day"))
        .count()
        .withColumn("earlier", row_offset)
    )
    day_counts, metrics = materialize_with_metrics(day_counts, rows=F.sum("count"))
    total_rows = metrics["rows"] or 1
    num_tasks = task_count(actions.sparkSession, total_rows)
    row_hash = xxhash64("user_id", substring_index("action_time", ":", 1))
    if hot_users := find_hot_keys(actions, "user_id", row_count=total_rows):
        row_hash = when(
            hot_users.suspected(),
            xxhash64("action_time", "session_id", "click_product_id"),
        ).otherwise(row_hash)
    task = integer_quotient(
        (col("earlier") + pmod(row_hash, col("count"))) * num_tasks, lit(total_rows)
    ).cast("int")
    with_offsets = with_day.join(
        broadcast(day_counts), col("action_day").eqNullSafe(col("day"))
    )
    return with_offsets.select(*with_day.columns, task.alias("task")), num_tasks


def enrich_actions(
    actions: DataFrame, users: DataFrame, cities: DataFrame, products: DataFrame
) -> DataFrame:
    """Add ``action_day`` and left join the user, city and clicked product attributes onto every action.

    The day is null if the timestamp is invalid. Unmatched rows get null attributes; the ``_listed`` columns distinguish
    them from matches with null values. Actions are shuffled once, by day, and each task receives only the dimension
    rows for its own join keys. Dimensions therefore need not be small enough to broadcast, and hot keys cause no skew.
    """
    products = products.where(col("product_id") != NO_ID).withColumnRenamed(
        "product_id", "click_product_id"
    )
    dimensions = {
        "user_listed": users.select("user_id", "age", "professional", "gender"),
        "city_listed": cities.select("city_id", "city_name", "area"),
        "product_listed": products.select(
            "click_product_id", "product_name", "extend_info"
        ),
    }
    with_task, num_tasks = _assign_write_tasks(actions)
    join_keys = [dimension.columns[0] for dimension in dimensions.values()]
    ids = with_task.select("task", *join_keys).repartitionById(num_tasks, "task")
    task_keys = materialize(
        ids.select("task", posexplode(array(*join_keys)).alias("kind", "id")).distinct()
    )
    enriched = with_task.repartitionById(num_tasks, "task")
    for dim_index, (flag_col, dimension) in enumerate(dimensions.items()):
        join_key, *attributes = dimension.columns
        dim_keys = task_keys.where(col("kind") == dim_index).select(
            "task", col("id").alias(join_key)
        )
        lookup = dim_keys.join(dimension.withColumn(flag_col, lit(True)), join_key)
        joined = enriched.join(
            lookup.repartitionById(num_tasks, "task").hint("shuffle_hash"),
            ["task", join_key],
            "left",
        )
        enriched = joined.select(
            *enriched.columns, col(flag_col).isNotNull().alias(flag_col), *attributes
        )
    return enriched.drop("task")


@job
def load_action_mart(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Overwrite the action mart with actions enriched with user, city and product attributes, partitioned by day."""
    dimensions = (
        read_table(spark, source, table) for table in (USERS, CITIES, PRODUCTS)
    )
    enriched = enrich_actions(read_actions(spark, source), *dimensions)
    return open_target(spark, target).replace(
        MART_TABLE, enriched, partition_by=["action_day"], dealt=True
    )
