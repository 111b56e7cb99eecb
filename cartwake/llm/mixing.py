"""Mix data sources to target weights, with a cap on the number of epochs per source.

Water-filling converts weights to target sizes: a source that would exceed the epoch limit is clamped, and its excess
is redistributed to the others in proportion to their weights until every target is feasible. Each source is then
repeated for as many full epochs as fit. For the fractional epoch, its documents are ordered by a seeded hash and those
below a cutoff are sampled once more. This misses the target by at most half the total size of the documents that
share one sort key, which is nearly always a single document.

The plan is a DataFrame with one row per source. It is computed in Spark, so it scales to any number of sources.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    col,
    count_if,
    explode,
    expr,
    greatest,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
    zeroifnull,
)

from cartwake.functions.columns import integer_quotient, sum_if
from cartwake.llm.frames import SaltedGroups
from cartwake.operators.ordered import number_rows
from cartwake.operators.skew import find_hot_keys
from cartwake.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

MAX_BROADCAST_SOURCES = 100_000

# The random sort key is processed one radix digit at a time, so no window partition exceeds 2 ** _RADIX_BITS rows.
_RADIX_BITS = 11
_SORT_KEY_BITS = 3 * _RADIX_BITS


def _null_safe_source_key(source: str) -> Column:
    """Wrap the source in a struct to get a null-safe join key."""
    return struct(col(source).cast("string").alias("source")).alias("key")


def _place(doc_id: str, seed: int) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), doc_id), 64 - _SORT_KEY_BITS).alias(
        "place"
    )


def _join_by_source(
    rows: DataFrame, per_source_df: DataFrame, sources: int
) -> DataFrame:
    if sources <= MAX_BROADCAST_SOURCES:
        return rows.join(broadcast(per_source_df), "key", "left")
    groups = SaltedGroups(rows, "key", spread_by="place")
    return groups.join(groups.totals().join(per_source_df, "key", "left"))


@dataclass(frozen=True)
class Mixture:
    """A per-source sampling plan: ``source``, ``weight``, ``source_size``, ``target``, full ``epochs``, ``cutoff``."""

    plan: DataFrame
    sources: int
    seed: int

    def with_copies(
        self, docs: DataFrame, doc_id: str = "doc_id", source: str = "source"
    ) -> DataFrame:
        """Add the source's ``source_size`` and ``target`` to each row, and the row's number of ``copies`` in the mix.

        Rows with the same id and source get the same number of copies. Sources missing from the plan get 0 copies and
        null ``source_size`` and ``target``. Input columns with these three names are overwritten.
        """
        added_columns = "source_size", "target", "copies"
        return self._planned(docs.drop(*added_columns), doc_id, source).select(
            "row.*", *added_columns
        )

    def sample(
        self, docs: DataFrame, doc_id: str = "doc_id", source: str = "source"
    ) -> DataFrame:
        """Return the mixed dataset, with each row of ``docs`` unchanged and emitted once per planned copy."""
        repeated_df = self._planned(docs, doc_id, source).select(
            "row", explode(array_repeat(lit(0), "copies"))
        )
        return repeated_df.select("row.*")

    def _planned(self, docs: DataFrame, doc_id: str, source: str) -> DataFrame:
        df = docs.select(
            struct("*").alias("row"),
            _null_safe_source_key(source),
            _place(doc_id, self.seed),
        )
        joined_df = _join_by_source(
            df, self.plan.select("*", _null_safe_source_key("source")), self.sources
        )
        copies = col("epochs") + (col("place") < col("cutoff")).cast("int")
        return joined_df.withColumn("copies", zeroifnull(copies))


def plan_mixture(
    docs: DataFrame,
    weights: DataFrame,
    max_epochs: int = 3,
    budget_share: float = 1.0,
    seed: int = 0,
    doc_id: str = "doc_id",
    source: str = "source",
    size: str = "size",
) -> Mixture:
    """Allocate ``budget_share`` times the total size across sources, capping each at ``max_epochs`` times its size.

    ``docs`` is scanned four times, so materialize ``size`` if it is expensive to compute. ``weights`` has ``source``
    and ``weight`` columns. A null source is treated as a regular source. Null or negative sizes and weights count as
    0, as do missing weights, and multiple weights for a source are summed. If all weighted sources reach their cap,
    the remaining budget is unused.
    """
    if max_epochs < 1 or budget_share < 0:
        raise ValueError(
            "max_epochs must be at least 1, and budget_share must not be negative"
        )
    doc_size = greatest(col(size).cast("long"), lit(0)).alias("size")
    df = docs.select(_null_safe_source_key(source), _place(doc_id, seed), doc_size)
    weight = F.sum(greatest(col("weight").cast("double"), lit(0.0))).alias("weight")
    sizes_df = df.groupBy("key").agg(F.sum("size").alias("source_size"))
    sources_df, metrics = materialize_with_metrics(
        sizes_df.join(
            weights.groupBy(_null_safe_source_key("source")).agg(weight), "key", "left"
        ).fillna(0, "weight"),
        sources=F.count("*"),
        size=F.sum("source_size"),
    )
    limit = col("source_size") * max_epochs
    level = _solve_water_filling(
        sources_df, limit, budget_share * (metrics["size"] or 0)
    )
    target_size = F.round("target").cast("long")
    epoch_size = greatest("source_size", lit(1))
    targets_df = sources_df.withColumn(
        "target", least(col("weight") * level, limit)
    ).withColumns(
        {
            "epochs": integer_quotient(target_size, epoch_size).cast("int"),
            "wanted": target_size % epoch_size,
        }
    )
    plan_df = targets_df.join(
        _find_cutoffs(df, targets_df, metrics["sources"]), "key", "left"
    ).fillna(0, "cutoff")
    columns = "key.source", "weight", "source_size", "target", "epochs", "cutoff"
    return Mixture(materialize(plan_df.select(*columns)), metrics["sources"], seed)


def _solve_water_filling(sources: DataFrame, limit: Column, budget: float) -> float:
    """Return the size per unit of weight for unclamped sources, raising it until no further source is clamped."""
    level, prev_count = 0.0, None
    while True:
        is_clamped = (col("weight") > 0) & (col("weight") * level >= limit)
        count, clamped_size, unclamped_weight = sources.agg(
            count_if(is_clamped),
            sum_if(is_clamped, limit),
            sum_if(~is_clamped, "weight"),
        ).first()
        if count == prev_count or not unclamped_weight:
            return level
        level = max(level, (budget - clamped_size) / unclamped_weight)
        prev_count = count


def _find_cutoffs(rows: DataFrame, targets_df: DataFrame, sources: int) -> DataFrame:
    """Use radix selection to find each source's sort key cutoff whose cumulative size is closest to ``wanted``."""
    prefixes_df = targets_df.where("wanted > 0").select(
        "key", "wanted", lit(0).alias("prefix")
    )
    preceding_size = F.sum("cell_size").over(
        Window.partitionBy("key").orderBy("prefix")
    ) - col("cell_size")
    for shift in reversed(range(0, _SORT_KEY_BITS, _RADIX_BITS)):
        joined_df = _join_by_source(
            rows, prefixes_df.select("key", "wanted", "prefix"), sources
        )
        buckets_df = (
            joined_df.where(shiftright("place", shift + _RADIX_BITS) == col("prefix"))
            .groupBy("key", "wanted", shiftright("place", shift).alias("prefix"))
            .agg(F.sum("size").alias("cell_size"))
        )
        prefixes_df = buckets_df.withColumn(
            "wanted", col("wanted") - preceding_size
        ).where("wanted >= 0 AND wanted < cell_size")
    return prefixes_df.select(
        "key", expr("prefix + int(2 * wanted >= cell_size) AS cutoff")
    )


def assign_cyclic_weights(
    docs: DataFrame, cycle: tuple[float, ...] = (1, 2, 3), source: str = "source"
) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to the sources, sorted by code point with nulls last."""
    sources_df, count = materialize_with_count(
        docs.select(col(source).cast("string").alias("source")).distinct()
    )
    sources_df = sources_df.withColumn("unnamed", col("source").isNull())
    ranked_df = number_rows(
        sources_df,
        [],
        ["unnamed", "source"],
        "rank",
        find_hot_keys(sources_df, row_count=count),
    )
    weight = lit([float(weight) for weight in cycle])[
        ((col("rank") - 1) % len(cycle)).cast("int")
    ]
    return ranked_df.select("source", weight.alias("weight"))
