"""Market basket analysis of categories that are ordered together."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    count,
    size,
    sort_array,
)

from cartwake.functions.actions import is_order, split_id_list
from cartwake.jobs import job
from cartwake.operators.support import min_support_count
from cartwake.sources.tables import read_actions
from cartwake.workspace import materialize_with_metrics


def build_order_baskets(actions: DataFrame, item_type: str) -> DataFrame:
    """Return each order's distinct category or product IDs as the sorted array ``items``, dropping empty baskets."""
    items = sort_array(array_distinct(split_id_list(f"order_{item_type}_ids")))
    return actions.where(
        is_order() & col(f"order_{item_type}_ids").rlike("[^,]")
    ).select(items.alias("items"))


def mine_frequent_category_sets(
    actions: DataFrame, min_support: float = 0.005, min_baskets: int = 3
) -> DataFrame:
    """Mine the category itemsets that meet ``min_support`` and ``min_baskets``, using parallel FP-growth."""
    baskets, metrics = materialize_with_metrics(
        build_order_baskets(actions, "category"), baskets=count("*")
    )
    basket_count = max(metrics["baskets"], 1)
    min_count = min_support_count(basket_count, min_support, min_baskets)
    # FP-growth uses ceil(minSupport * basket_count); subtract 0.5 so floating-point error cannot raise the threshold.
    itemsets = (
        FPGrowth(
            itemsCol="items", minSupport=min(1.0, (min_count - 0.5) / basket_count)
        )
        .fit(baskets)
        .freqItemsets
    )
    return itemsets.where(col("freq") >= min_count).select(
        array_join(sort_array("items"), ",").alias("category_ids"),
        size("items").alias("set_size"),
        col("freq").alias("baskets"),
        (col("freq") / basket_count).alias("support"),
    )


@job
def frequent_category_sets(
    spark: SparkSession, source: str, min_support: float = 0.005, min_baskets: int = 3
) -> DataFrame:
    """Find the sets of categories, of any size, that are frequently ordered together."""
    return mine_frequent_category_sets(
        read_actions(spark, source), min_support, min_baskets
    )
