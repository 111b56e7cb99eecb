"""Top-k helpers. Sort orders must end in a tiebreaker so that results do not depend on partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, lit, row_number

from cartwake.functions.columns import ColumnOrName


def top_rows(df: DataFrame, order: Sequence[ColumnOrName], limit: int) -> DataFrame:
    """Return the top ``limit`` rows with their ``rank``. Only each partition's local top rows are shuffled."""
    return (
        df.orderBy(*order)
        .limit(limit)
        .withColumn("rank", row_number().over(Window.orderBy(*order)))
    )


def top_rows_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group with their ``rank``.

    Spark also applies the limit before the shuffle, so a skewed group shuffles at most ``limit`` rows per partition.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).where(col("rank") <= limit)


def first_row_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row of each group."""
    return top_rows_per_group(df, keys, order, 1).drop("rank")


def most_frequent_value(df: DataFrame, column: str, frequency: Column) -> Column:
    """Return the ``column`` value with the highest ``frequency`` aggregate as a literal, or null if ``df`` is empty."""
    top_row = (
        df.groupBy(column)
        .agg(frequency.alias("_frequency"))
        .orderBy(desc("_frequency"), column)
        .first()
    )
    return lit(top_row[column] if top_row else None).cast(df.schema[column].dataType)
