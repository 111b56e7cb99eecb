"""Column expressions for classifying and filtering rows of the action table.

A row can populate the columns of several action types. The order of precedence is click, order, payment, search.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, array_remove, col, count_if, lit, split, when

from cartwake.functions.columns import ColumnOrName

# Sentinel value of the click ID columns in non-click rows.
NO_ID = -1


def is_click() -> Column:
    """Match rows that have a clicked category ID, regardless of the other columns."""
    return col("click_category_id") != NO_ID


def is_product_click() -> Column:
    """Match clicks that also have a product ID."""
    return is_click() & (col("click_product_id") != NO_ID)


def is_order() -> Column:
    """Match non-click rows with a non-null list of ordered categories, even if the list is empty."""
    return ~is_click() & col("order_category_ids").isNotNull()


def is_payment() -> Column:
    """Match rows with a non-null list of paid categories that are neither clicks nor orders."""
    return (
        ~is_click()
        & col("order_category_ids").isNull()
        & col("pay_category_ids").isNotNull()
    )


def is_search() -> Column:
    """Match rows with a search keyword that are not clicks, orders or payments."""
    no_purchase = col("order_category_ids").isNull() & col("pay_category_ids").isNull()
    return ~is_click() & no_purchase & col("search_keyword").isNotNull()


def funnel_action_kind() -> Column:
    """Classify a row as ``click``, ``order``, ``pay`` or null.

    Unlike :func:`action_kind`, this does not read the keyword column.
    """
    return when(is_click(), "click").when(is_order(), "order").when(is_payment(), "pay")


def action_kind() -> Column:
    """Classify a row as ``click``, ``order``, ``pay``, ``search`` or ``other``."""
    return funnel_action_kind().when(is_search(), "search").otherwise("other")


def action_count_aggs() -> list[Column]:
    """Return the ``click_count``, ``order_count`` and ``pay_count`` aggregates over the ``kind`` column."""
    return [
        count_if(col("kind") == kind).alias(f"{kind}_count")
        for kind in ("click", "order", "pay")
    ]


def split_id_list(ids: ColumnOrName) -> Column:
    """Split a comma-separated list and drop empty items, without trimming or deduplicating."""
    return array_remove(split(ids, ","), "")


def referenced_ids(entity: str) -> Column:
    """Return a row's clicked, ordered or paid IDs as a string array. ``entity`` is ``category`` or ``product``."""
    clicked_id = col(f"click_{entity}_id")
    return (
        when(is_click(), when(clicked_id != NO_ID, array(clicked_id.cast("string"))))
        .when(is_order(), split_id_list(f"order_{entity}_ids"))
        .when(is_payment(), split_id_list(f"pay_{entity}_ids"))
    )


def in_date_range(start: str | None, end: str | None) -> Column:
    """Match rows whose ``date``, compared as a string, is within the inclusive bounds.

    A bound that is ``None`` or empty is ignored.
    """
    condition = lit(True)
    if start:
        condition &= col("date") >= start
    if end:
        condition &= col("date") <= end
    return condition
