"""Schemas of the input tables."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


@dataclass(frozen=True)
class TableSpec:
    """A table's name within a source and its required schema."""

    name: str
    schema: StructType


def _table(name: str, /, **columns: DataType) -> TableSpec:
    return TableSpec(
        name,
        StructType(
            [StructField(column, data_type) for column, data_type in columns.items()]
        ),
    )


_TEXT, _LONG = StringType(), LongType()

ACTIONS = _table(
    "user_visit_action",
    date=_TEXT,
    user_id=_LONG,
    session_id=_TEXT,
    page_id=_LONG,
    action_time=_TEXT,
    search_keyword=_TEXT,
    click_category_id=_LONG,
    click_product_id=_LONG,
    order_category_ids=_TEXT,
    order_product_ids=_TEXT,
    pay_category_ids=_TEXT,
    pay_product_ids=_TEXT,
    city_id=_LONG,
)
USERS = _table(
    "user_info",
    user_id=_LONG,
    username=_TEXT,
    name=_TEXT,
    age=IntegerType(),
    professional=_TEXT,
    gender=_TEXT,
)
PRODUCTS = _table(
    "product_info", product_id=_LONG, product_name=_TEXT, extend_info=_TEXT
)
CITIES = _table("city_info", city_id=_LONG, city_name=_TEXT, area=_TEXT)
CONDITIONS = _table("report_conditions", condition_name=_TEXT, params_json=_TEXT)

AD_LOG = _table(
    "ads_log",
    log_partition=_LONG,
    log_offset=_LONG,
    arrived_at=TimestampType(),
    line=_TEXT,
)

# Manual bans and unbans entered by operators.
BLACKLIST_EDITS = _table(
    "blacklist_edits",
    edit_id=_LONG,
    user_id=_TEXT,
    edited_at=TimestampType(),
    banned=BooleanType(),
)

# Snapshot of the key-value serving store, used to seed the streaming jobs.
BLACKLIST = _table("ad_blacklist", user_id=_TEXT)
STORED_USER_COUNTS = _table("stored_user_counts", counter_key=_TEXT, click_count=_LONG)
STORED_CITY_COUNTS = _table("stored_city_counts", counter_key=_TEXT, click_count=_LONG)
STORED_TOP_ADS = _table(
    "stored_top_ads", store_key=_TEXT, area=_TEXT, top_ads_json=_TEXT
)
