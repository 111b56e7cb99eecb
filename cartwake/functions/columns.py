"""Small general-purpose column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    assert_true,
    call_function,
    coalesce,
    col,
    explode,
    lit,
    when,
)

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return a ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column


def pushdown_barrier(value: Column) -> Column:
    """Wrap ``value`` to block predicate pushdown, which would copy an expensive expression into a downstream filter."""
    return explode(array(value))


def assert_condition(condition: Column, error_message: Column) -> Column:
    """Return a predicate that keeps every row, but fails with ``error_message`` if one violates ``condition``."""
    return assert_true(condition, error_message).isNull()


def integer_quotient(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Perform exact integer division, truncating toward zero. A double would lose precision on large totals."""
    return call_function("div", as_column(dividend), as_column(divisor))


def sum_if(condition: Column, value: ColumnOrName) -> Column:
    """Sum ``value`` over the rows that match ``condition``, returning 0 if there are none."""
    return coalesce(F.sum(when(condition, as_column(value))), lit(0))
