"""Skew-tolerant window functions over ordered groups.

Ordinary groups use one shuffle and a standard window. For hot groups, duplicate rows are collapsed into weighted
rows, which are then range-partitioned into contiguous, evenly sized slices. Windows run per slice, and only a few
rows per slice go to a single task to correct the results across slice boundaries. Both paths are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    floor,
    lag,
    least,
    lit,
    row_number,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from cartwake.functions.columns import ColumnOrName
from cartwake.operators.partitions import repartition_by_keys
from cartwake.operators.skew import (
    HotKeys,
    find_hot_keys,
    get_hot_key_threshold,
    repeat_rows,
)
from cartwake.workspace import materialize

WEIGHT_COLUMN = "weight"

_SLICE_COLUMN = "_slice"
_COPY_COLUMN = "_copy"
_SLICES_PER_MERGE = 64


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted ascending by ``order``.

    Each row's ``weight`` is the number of identical input rows it represents. The last ``lookahead`` duplicates of
    a collapsed row are kept as separate rows, so all duplicates within a weighted row have the same lead values.
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    lookahead: int
    ordinary: DataFrame
    sliced: DataFrame | None = None
    sliced_order: tuple[str, ...] = ()

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        lookahead: int = 0,
        hot: HotKeys | None = None,
    ) -> OrderedGroups:
        """Group ``df``. Pass ``hot`` if hot keys are cheaper to detect upstream, on a subset of ``keys``."""
        hot = find_hot_keys(df, *keys) if hot is None else hot
        unit_weighted = df.withColumn(WEIGHT_COLUMN, lit(1).cast("long"))
        if not hot:
            return cls(tuple(keys), tuple(order), lookahead, unit_weighted)
        total_order = (
            *order,
            *(name for name in df.columns if name not in (*keys, *order)),
        )
        num_tail = least(col(WEIGHT_COLUMN) - 1, lit(lookahead))
        num_slices = max(2, hot.tasks)
        sliced = (
            _collapse_duplicates_per_partition(df.where(hot.suspected()), num_slices)
            .repartitionByRange(num_slices, *keys, *total_order)
            .withColumn(_SLICE_COLUMN, spark_partition_id())
            .groupBy(*df.columns, _SLICE_COLUMN)
            .agg(F.sum(WEIGHT_COLUMN).alias(WEIGHT_COLUMN))
            .withColumn(_COPY_COLUMN, explode(sequence(lit(0), num_tail)))
            .withColumn(
                WEIGHT_COLUMN,
                when(col(_COPY_COLUMN) == 0, col(WEIGHT_COLUMN) - num_tail).otherwise(
                    1
                ),
            )
        )
        ordinary = unit_weighted.where(~hot.suspected())
        # Range bounds are sampled, so materialize the slices to give every downstream use the same boundaries.
        materialized = materialize(sliced)
        # Use one task per slice. A window's own shuffle would put more slices in each task as the input grows.
        partitioned = materialized.repartitionById(num_slices, _SLICE_COLUMN)
        return cls(
            tuple(keys),
            tuple(order),
            lookahead,
            ordinary,
            partitioned,
            (*total_order, _COPY_COLUMN),
        )

    def spread(self, row_count: int) -> OrderedGroups:
        """Repartition the ordinary groups by key, sized for ``row_count`` rows. Later windows reuse this shuffle."""
        return replace(
            self,
            ordinary=repartition_by_keys(
                self.ordinary, *self.keys, row_count=row_count
            ),
        )

    def running_sum(self, output_col: str, value: ColumnOrName) -> OrderedGroups:
        """Add the cumulative sum of ``value`` within each group. Summing ``weight`` gives row numbers."""
        return self._running(
            output_col,
            value,
            F.sum,
            lambda local, carry: coalesce(local + carry, local, carry),
        )

    def running_min(self, output_col: str, value: ColumnOrName) -> OrderedGroups:
        """Add the cumulative minimum of ``value`` within each group, ignoring nulls."""
        return self._running(output_col, value, F.min, least)

    def lead(self, **columns: tuple[str, int]) -> OrderedGroups:
        """Add a lead column for each ``name=(column, offset)``. Values past the end of the group are null."""
        max_offset = max(offset for _, offset in columns.values())
        if max_offset > self.lookahead:
            raise ValueError(
                f"the groups were prepared to look {self.lookahead} rows ahead, not {max_offset}"
            )

        def build_leads(window: WindowSpec) -> dict[str, Column]:
            return {
                name: F.lead(column, offset).over(window)
                for name, (column, offset) in columns.items()
            }

        ordinary = self.ordinary.withColumns(build_leads(self._group_window()))
        if self.sliced is None:
            return replace(self, ordinary=ordinary)
        # Lead values for a slice's tail can only come from that tail or from the heads of later slices.
        window = self._slice_window()
        flagged = self.sliced.withColumns(
            {
                "_head": lag(_SLICE_COLUMN, max_offset).over(window).isNull(),
                "_tail": F.lead(_SLICE_COLUMN, max_offset).over(window).isNull(),
            }
        )
        interior = flagged.withColumns(build_leads(window)).where(~col("_tail"))
        cross_slice_window = Window.partitionBy(*self.keys).orderBy(*self.sliced_order)
        boundary = (
            flagged.where(col("_head") | col("_tail"))
            .withColumns(build_leads(cross_slice_window))
            .where("_tail")
        )
        return replace(
            self,
            ordinary=ordinary,
            sliced=interior.unionByName(boundary).drop("_head", "_tail"),
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> OrderedGroups:
        """Apply a transformation that does not cross group boundaries, such as a filter."""
        sliced = None if self.sliced is None else func(self.sliced)
        return replace(self, ordinary=func(self.ordinary), sliced=sliced)

    def weighted(self) -> DataFrame:
        """Return the rows with their ``weight``. Aggregations should sum it instead of counting rows."""
        return (
            self.ordinary
            if self.sliced is None
            else self.ordinary.unionByName(
                self.sliced.drop(_SLICE_COLUMN, _COPY_COLUMN)
            )
        )

    def summed_by(self, *columns: str, **totals: Column) -> DataFrame:
        """Aggregate by the group keys and ``columns``, returning total ``weight`` and weighted sums of ``totals``.

        Ordinary groups are already partitioned by key, so they are not shuffled again.
        """
        sums = [
            F.sum(value * col(WEIGHT_COLUMN)).alias(name)
            for name, value in {WEIGHT_COLUMN: lit(1), **totals}.items()
        ]
        return self.transform(
            lambda df: df.groupBy(*self.keys, *columns).agg(*sums)
        ).weighted()

    def unfolded(self) -> DataFrame:
        """Expand to one row per input row. ``copy`` numbers the collapsed duplicates from 1 to ``weight``."""
        ordinary = self.ordinary.withColumn("copy", col(WEIGHT_COLUMN))
        if self.sliced is None:
            return ordinary
        return ordinary.unionByName(
            repeat_rows(
                self.sliced.drop(_SLICE_COLUMN, _COPY_COLUMN), WEIGHT_COLUMN, "copy"
            )
        )

    def to_lists(
        self, value_col: str, output_col: str, compress: Callable[[Column], Column]
    ) -> DataFrame:
        """Return one row per group, with its values collected in order into the array ``output_col``.

        Hot groups are tree-aggregated from chunks, applying ``compress`` at each level, and duplicate rows appear
        at most ``lookahead + 1`` times. ``compress`` must therefore return a short array that can replace its input
        anywhere within a longer array.
        """

        def collect_sorted(order: Sequence[str], item_col: str) -> Column:
            return sort_array(
                collect_list(struct(*order, col(item_col).alias("_item")))
            )["_item"]

        ordinary = self.ordinary.groupBy(*self.keys).agg(
            collect_sorted(self.order, value_col).alias(output_col)
        )
        if self.sliced is None:
            return ordinary
        spark = self.sliced.sparkSession
        chunk_id = floor(
            row_number().over(self._slice_window()) / get_hot_key_threshold(spark)
        )
        partials = self.sliced.withColumns(
            {
                "_section": floor(col(_SLICE_COLUMN) / _SLICES_PER_MERGE),
                "_chunk": chunk_id,
            }
        )
        levels = ["_section", _SLICE_COLUMN, "_chunk"]
        partials = partials.groupBy(*self.keys, *levels).agg(
            compress(collect_sorted(self.sliced_order, value_col)).alias(output_col)
        )
        while levels:
            merged = flatten(collect_sorted([levels.pop()], output_col))
            partials = partials.groupBy(*self.keys, *levels).agg(
                compress(merged).alias(output_col)
            )
        return ordinary.unionByName(partials)

    def _group_window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys).orderBy(*self.order)

    def _slice_window(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, _SLICE_COLUMN).orderBy(*self.sliced_order)

    def _running(
        self,
        output_col: str,
        value: ColumnOrName,
        aggregate: Callable[[ColumnOrName], Column],
        combine: Callable[[Column, Column], Column],
    ) -> OrderedGroups:
        def accumulate(window: WindowSpec) -> Column:
            return aggregate(value).over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )

        ordinary = self.ordinary.withColumn(
            output_col, accumulate(self._group_window())
        )
        if self.sliced is None:
            return replace(self, ordinary=ordinary)
        preceding_slices = (
            Window.partitionBy(*self.keys)
            .orderBy(_SLICE_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        slice_key = struct(*self.keys, _SLICE_COLUMN).alias("_place")
        slice_totals = self.sliced.groupBy(*self.keys, _SLICE_COLUMN).agg(
            aggregate(value).alias("_total")
        )
        # Only a slice's first group can start in an earlier slice, so at most one row per slice is broadcast.
        carryover = slice_totals.select(
            slice_key, aggregate("_total").over(preceding_slices).alias("_earlier")
        ).dropna()
        sliced = (
            self.sliced.select(
                "*", slice_key, accumulate(self._slice_window()).alias(output_col)
            )
            .join(broadcast(carryover), "_place", "left")
            .withColumn(output_col, combine(col(output_col), col("_earlier")))
            .drop("_place", "_earlier")
        )
        return replace(self, ordinary=ordinary, sliced=sliced)


def _collapse_duplicates_per_partition(df: DataFrame, num_partitions: int) -> DataFrame:
    """Collapse duplicates within each input partition into one row with a ``weight``, using ``num_partitions`` tasks.

    A plain aggregation would hold all of a partition's distinct rows in memory. Duplicates from different input
    partitions stay separate, so the copies of a heavily duplicated row are not all shuffled to one task.
    """
    with_origin = df.withColumn("_origin", spark_partition_id())
    partitioned = with_origin.repartition(num_partitions, *with_origin.columns)
    return (
        partitioned.groupBy(*with_origin.columns)
        .agg(count("*").alias(WEIGHT_COLUMN))
        .drop("_origin")
    )


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    output_col: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add 1-based row numbers to distinct rows within groups of any size, or globally if ``keys`` is empty."""
    return (
        OrderedGroups.of(df, keys, order, hot=hot)
        .running_sum(output_col, WEIGHT_COLUMN)
        .weighted()
        .drop(WEIGHT_COLUMN)
    )
