"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    getbit,
    inline,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    transform,
    xxhash64,
)

_NUM_SALTS = 64
_BLOOM_FILTER_WORDS = 1 << 20


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often ``body`` references it."""
    return transform(array(value), lambda x: body(x))[0]


def columns_except(rows: DataFrame, *names: str) -> list[Column]:
    """Return all columns of ``rows`` except ``names``, quoted to handle special characters."""
    return [col(f"`{name.replace('`', '``')}`") for name in rows.drop(*names).columns]


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing input columns of the same names.

    The struct is evaluated once per row: predicate pushdown on its fields cannot duplicate the expression.
    """
    field_names = rows.select(struct_col).schema[0].dataType.names
    return rows.select(*columns_except(rows, *field_names), inline(array(struct_col)))


def split_by_bloom_filter(
    rows: DataFrame, key: str, lookup_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches of integer ``key`` in one-column ``lookup_keys``.

    This avoids shuffling every wide row for an exact join with few keys. Only a hash bitmap of at most a million rows
    is broadcast. False positives increase as ``lookup_keys`` approaches 64 million keys; there are no false negatives.
    """

    def get_bit_position(value: Column) -> tuple[Column, Column]:
        hashed = xxhash64(value.cast("long"))
        return pmod(hashed, lit(_BLOOM_FILTER_WORDS)), shiftrightunsigned(
            hashed, 58
        ).cast("int")

    bit_positions = lookup_keys.select(*get_bit_position(lookup_keys[0])).toDF(
        "word", "bit"
    )
    bitmap = broadcast(
        bit_positions.groupBy("word").agg(F.expr("bit_or(shiftleft(1L, bit)) AS bits"))
    )
    word, bit = get_bit_position(rows[key])
    is_bit_set = (bitmap["word"] == word) & (getbit(bitmap["bits"], bit) == 1)
    return rows.join(bitmap, is_bit_set, "left_semi"), rows.join(
        bitmap, is_bit_set, "left_anti"
    )


class SaltedGroups:
    """Aggregates rows by key and joins the results back, using salting to handle skew without a hot-key detection pass.

    Each row gets one of 64 salts by hashing its ``spread_by`` column. The aggregate records which salts occur in each
    group and is replicated only for those, so replication never exceeds a group's row count. The join is a plain
    equi-join, so adaptive query execution can split it further. Rows with a null key never match.
    """

    def __init__(self, rows: DataFrame, key: str, spread_by: str) -> None:
        self._key = key
        self._rows = rows.withColumn("_salt", pmod(F.hash(spread_by), lit(_NUM_SALTS)))

    def totals(self, **aggregates: Column) -> DataFrame:
        """Return one row per key. It may be filtered, extended or stored before :meth:`join` if it keeps ``_salts``."""
        agg_exprs = (expr.alias(name) for name, expr in aggregates.items())
        return self._rows.groupBy(self._key).agg(
            F.expr("bit_or(shiftleft(1L, _salt)) AS _salts"), *agg_exprs
        )

    def join(self, totals: DataFrame) -> DataFrame:
        """Inner join the rows with ``totals`` on the salted key."""
        used_salts = F.filter(
            sequence(lit(0), lit(_NUM_SALTS - 1)),
            lambda salt: getbit("_salts", salt) == 1,
        )
        replicated = totals.withColumn("_salt", explode(used_salts)).drop("_salts")
        return self._rows.join(replicated, [self._key, "_salt"]).drop("_salt")
