"""Data quality checks for issues in the action table that would distort the reports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lit,
    substring_index,
)

from cartwake.functions.actions import NO_ID, is_click
from cartwake.functions.columns import pushdown_barrier
from cartwake.functions.times import parse_time
from cartwake.jobs import job
from cartwake.operators.partitions import repartition_by_keys
from cartwake.operators.skew import find_hot_keys, collapse_hot_duplicates
from cartwake.sources.schemas import CITIES, PRODUCTS, USERS
from cartwake.sources.tables import read_actions, read_table

_ID_LIST_COLUMNS = (
    "order_category_ids",
    "order_product_ids",
    "pay_category_ids",
    "pay_product_ids",
)


def _build_row_checks() -> dict[str, Column]:
    """Return the failure condition of each row-level check. Requires the ``good_time`` column."""
    kind_flags = [
        is_click(),
        col("order_category_ids").isNotNull(),
        col("pay_category_ids").isNotNull(),
    ]
    return {
        "null_session": col("session_id").isNull(),
        "bad_time": ~col("good_time"),
        "date_mismatch": col("good_time")
        & ~col("date").eqNullSafe(substring_index("action_time", " ", 1)),
        "mixed_kind": sum(flag.cast("int") for flag in kind_flags) >= 2,
        "bad_list": greatest(
            *(
                ~col(name).rlike(r"^[0-9]++(?:,[0-9]++)*+\z")
                for name in _ID_LIST_COLUMNS
            )
        ),
    }


def _count_orphan_ids(
    foreign_keys: DataFrame, dimension: DataFrame, check_name: str
) -> DataFrame:
    """Count rows whose foreign key is missing from a dimension table. Pre-aggregating avoids a skewed join."""
    orphans = (
        foreign_keys.groupBy(*foreign_keys.columns)
        .count()
        .join(dimension, foreign_keys.columns, "left_anti")
    )
    return orphans.agg(F.sum("count").alias(check_name))


def _count_duplicate_rows(actions: DataFrame) -> DataFrame:
    """Count duplicate rows, excluding the first occurrence of each.

    Nearly all rows are unique, so map-side aggregation would only hold a whole input split in memory. Only heavily
    duplicated rows (hot keys) are aggregated before the shuffle.
    """
    columns = actions.columns
    row_count = actions.count()
    df = collapse_hot_duplicates(
        actions, find_hot_keys(actions, *columns, row_count=row_count), "copies"
    )
    counts = (
        repartition_by_keys(df, *columns, row_count=row_count)
        .groupBy(*columns)
        .agg(F.sum("copies").alias("copies"))
    )
    return counts.agg(F.sum(col("copies") - 1).alias("repeated_row"))


def run_quality_checks(
    actions: DataFrame, users: DataFrame, products: DataFrame, cities: DataFrame
) -> DataFrame:
    """Return one row per check with its number of failing rows. A row can fail multiple checks."""
    flagged = actions.withColumn(
        "good_time", pushdown_barrier(parse_time("action_time").isNotNull())
    )
    clicked_ids = actions.select(col("click_product_id").alias("product_id")).where(
        col("product_id") != NO_ID
    )
    counts = [
        flagged.agg(
            count("*").alias("total_rows"),
            *(count_if(v).alias(k) for k, v in _build_row_checks().items()),
        ),
        _count_duplicate_rows(actions),
        _count_orphan_ids(actions.select("user_id"), users, "unknown_user"),
        _count_orphan_ids(clicked_ids, products, "unknown_product"),
        _count_orphan_ids(actions.select("city_id"), cities, "unknown_city"),
    ]
    combined = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), counts
    )
    totals = combined.agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in combined.columns)
    )
    report = totals.unpivot("total_rows", None, "check_name", "failing_rows")
    return report.select("check_name", "failing_rows", "total_rows")


@job
def action_quality_report(spark: SparkSession, source: str) -> DataFrame:
    """Count null session ids, malformed timestamps and id lists, duplicate rows, and orphaned foreign keys."""
    dimensions = [
        read_table(spark, source, table) for table in (USERS, PRODUCTS, CITIES)
    ]
    return run_quality_checks(read_actions(spark, source), *dimensions)
