"""Subsequence matching and sequential pattern mining. Matches preserve order but need not be contiguous."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_position,
    coalesce,
    col,
    count,
    create_map,
    explode,
    get,
    least,
    lit,
    map_concat,
    map_filter,
    size,
    struct,
    transform_values,
    try_element_at,
    when,
)

from cartwake.workspace import materialize_with_metrics


def compress_sequence(items: Column, max_length: int) -> Column:
    """Compress an array of ids while preserving its subsequences of up to ``max_length`` items.

    The result's length is bounded in terms of the number of distinct ids. An item is kept only if it completes a new
    subsequence of at most ``max_length`` items (Simon's congruence). The accumulator's ``needs`` field maps each id to
    the length of the shortest new subsequence that its next occurrence would complete.
    """

    def merge_item(acc: Column, item: Column) -> Column:
        min_length = coalesce(try_element_at(acc["needs"], item), lit(1))
        other_lengths = map_filter(acc["needs"], lambda item_id, _: item_id != item)
        min_lengths = map_concat(
            transform_values(other_lengths, lambda _, n: least(n, min_length + 1)),
            create_map(item, min_length + 1),
        )
        updated = struct(
            array_append(acc["kept"], item).alias("kept"), min_lengths.alias("needs")
        )
        return when(min_length <= max_length, updated).otherwise(acc)

    initial = struct(
        array().cast("array<long>").alias("kept"),
        create_map().cast("map<long,int>").alias("needs"),
    )
    return aggregate(items, initial, merge_item, lambda acc: acc["kept"])


def matched_prefix_length(items: Column, pattern: Sequence[int]) -> Column:
    """Return the length of the longest prefix of ``pattern`` that is a subsequence of ``items``."""
    pattern_ids = array(*(lit(item).cast("long") for item in pattern)).cast(
        "array<long>"
    )
    return aggregate(
        items,
        lit(0),
        lambda acc, item: acc + item.eqNullSafe(get(pattern_ids, acc)).cast("int"),
    )


def mine_sequential_patterns(
    sequences: DataFrame, max_length: int, min_count: int
) -> DataFrame:
    """Return the subsequences (``pattern``) of 2 to ``max_length`` ids found in at least ``min_count`` sequences.

    ``sequences`` has an ``items`` array and its occurrence ``count``. As in PrefixSpan, patterns grow by one id per
    pass: each sequence extends only the frequent patterns it contains, using the suffix after their earliest match.
    """
    projected = sequences.select(
        array().cast("array<long>").alias("pattern"),
        col("items").alias("rest"),
        "count",
    )
    suffix = F.slice(
        "rest", array_position("rest", col("item")).cast("int") + 1, size("rest")
    )
    patterns = projected.drop("rest").limit(0)
    for length in range(1, max_length + 1):
        extended = projected.withColumn("item", explode(array_distinct("rest")))
        projected = extended.withColumns(
            {"pattern": array_append("pattern", col("item")), "rest": suffix}
        )
        if length == 1:
            continue
        counts = projected.groupBy("pattern").agg(F.sum("count").alias("count"))
        frequent, metrics = materialize_with_metrics(
            counts.where(col("count") >= min_count), patterns=count("*")
        )
        if metrics["patterns"] == 0:
            break
        patterns = patterns.unionByName(frequent)
        projected = projected.join(frequent, "pattern", "left_semi")
    return patterns
