"""Exact Jaccard similarity self-join over sets stored as one row per element."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, greatest, least, lit, struct

from cartwake.functions.columns import integer_quotient
from cartwake.operators.ordered import number_rows
from cartwake.operators.pairs import meetings
from cartwake.operators.skew import find_hot_keys, salted_join
from cartwake.operators.support import to_exact_fraction
from cartwake.workspace import materialize, materialize_with_count


def _ceil_fraction(ratio: Fraction, size: Column) -> Column:
    """Compute ``ceil(ratio * size)`` using integer arithmetic."""
    return integer_quotient(
        size * ratio.numerator + (ratio.denominator - 1), lit(ratio.denominator)
    )


def find_similar_sets(
    elements: DataFrame, min_similarity: float, min_size: int
) -> DataFrame:
    """Return similar ``(owner, item)`` sets as pairs ``owner_a < owner_b``, with ``shared`` count and ``similarity``.

    Items are ranked by ascending frequency. Similar sets must share some of their rarest items, so only those
    prefixes generate candidate pairs, which avoids pairing owners on popular items. The few candidates are then
    verified against the full sets. See the prefix and length filters in Xiao et al., "Efficient Similarity Joins for
    Near Duplicate Detection".
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    threshold = to_exact_fraction(min_similarity)
    overlap_ratio = threshold / (1 + threshold)
    min_prefix_matches = min(2, math.ceil(2 * overlap_ratio * max(min_size, 1)))

    sets, row_count = materialize_with_count(
        elements.select("owner", "item").distinct()
    )
    hot_owners, hot_items = (
        find_hot_keys(sets, name, row_count=row_count) for name in ("owner", "item")
    )
    set_sizes = (
        sets.groupBy("owner")
        .agg(count("*").alias("length"))
        .where(col("length") >= min_size)
    )
    item_counts = sets.groupBy("item").agg(count("*").alias("size"))
    enriched = salted_join(
        salted_join(sets, item_counts, hot_items), set_sizes, hot_owners
    )
    ranked = number_rows(
        enriched, ["owner"], ["size", "item"], "place", hot_owners
    ).select(
        col("item").alias("group"),
        "size",
        # "room" is the maximum overlap for which this item could be among the first min_prefix_matches shared items.
        struct(
            "length",
            "owner",
            (col("length") - col("place") + min_prefix_matches).alias("room"),
        ).alias("member"),
    )
    smaller = col("member")
    larger = col("partner")
    in_prefix = smaller["room"] >= _ceil_fraction(threshold, smaller["length"])
    larger_prefixes = materialize(ranked.where((col("size") > 1) & in_prefix))
    smaller_prefixes = larger_prefixes.where(
        smaller["room"] >= _ceil_fraction(overlap_ratio, smaller["length"] * 2)
    )

    total_length = smaller["length"] + larger["length"]
    can_match = least(
        smaller["room"], larger["room"], smaller["length"]
    ) >= _ceil_fraction(overlap_ratio, total_length)
    candidates = (
        meetings(smaller_prefixes, larger_prefixes)
        .where((smaller < larger) & can_match)
        .groupBy(
            smaller["owner"].alias("owner"),
            larger["owner"].alias("other"),
            total_length.alias("total_length"),
        )
        .count()
        .where(col("count") >= min_prefix_matches)
    )
    # Force a sort-merge join: materialized ids compress so well that the planner would broadcast millions of rows.
    all_items = sets.hint("merge")
    overlaps = (
        salted_join(all_items, candidates, hot_owners)
        .join(all_items.toDF("other", "item"), ["other", "item"], "left_semi")
        .groupBy("owner", "other", "total_length")
        .agg(count("*").alias("shared"))
    )
    return overlaps.where(
        col("shared") >= _ceil_fraction(overlap_ratio, col("total_length"))
    ).select(
        least("owner", "other").alias("owner_a"),
        greatest("owner", "other").alias("owner_b"),
        "shared",
        (col("shared") / (col("total_length") - col("shared"))).alias("similarity"),
    )
