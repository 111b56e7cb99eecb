"""Clicks, orders and payments per product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, lit, min_by, struct, when

from cartwake.functions.actions import is_product_click, action_count_aggs
from cartwake.jobs import job
from cartwake.operators.actions import explode_ids
from cartwake.operators.ranking import top_rows_per_group
from cartwake.sources.schemas import CITIES, PRODUCTS
from cartwake.sources.tables import read_actions, read_table


def compute_product_metrics(actions: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per product in the catalog or the actions. IDs are joined as strings, so ``07`` is not ``7``."""
    paying_users = count_distinct(when(col("kind") == "pay", col("user_id"))).alias(
        "paying_users"
    )
    counts = (
        explode_ids(actions, "product")
        .groupBy("product_id")
        .agg(*action_count_aggs(), paying_users)
    )
    catalog = products.select(
        col("product_id").cast("string"),
        lit(True).alias("listed"),
        "product_name",
        "extend_info",
    )
    return catalog.join(counts, "product_id", "full").fillna(0).fillna(False)


def rank_area_products(
    actions: DataFrame, cities: DataFrame, products: DataFrame, limit: int = 3
) -> DataFrame:
    """Return the most clicked products per area. Clicks are pre-aggregated by city before joining the dimensions."""
    clicks = (
        actions.where(is_product_click())
        .groupBy("city_id", col("click_product_id").alias("product_id"))
        .count()
    )
    area_clicks = (
        clicks.join(cities.dropna(subset="area"), "city_id")
        .groupBy("area", "product_id")
        .agg(
            F.sum("count").alias("click_count"),
            min_by("city_id", struct(-col("count"), "city_id")).alias("top_city_id"),
            (F.max("count") / F.sum("count")).alias("top_city_share"),
        )
    )
    top_products = top_rows_per_group(
        area_clicks, ["area"], [desc("click_count"), "product_id"], limit
    )
    return top_products.join(products, "product_id", "left").select(
        "area",
        "product_id",
        "product_name",
        "click_count",
        "rank",
        "top_city_id",
        "top_city_share",
    )


@job
def product_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Report clicks, orders, payments and paying users per product, with its name and seller label."""
    return compute_product_metrics(
        read_actions(spark, source), read_table(spark, source, PRODUCTS)
    )


@job
def area_top_products(spark: SparkSession, source: str, products: int = 3) -> DataFrame:
    """Find each area's most clicked products and the city that contributes the most clicks to each."""
    dimensions = read_table(spark, source, CITIES), read_table(spark, source, PRODUCTS)
    return rank_area_products(read_actions(spark, source), *dimensions, products)
