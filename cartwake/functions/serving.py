"""Key and value formats of the key-value serving store."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    create_map,
    lit,
    map_from_arrays,
    sort_array,
    struct,
    substr,
    substring_index,
    to_json,
    transform,
    when,
)

from cartwake.functions.columns import ColumnOrName, as_column
from cartwake.functions.times import parse_day

# Keys that serving store consumers use to read the blacklist set, the two counter hashes and the daily top ads.
BLACKLIST_SET = "blacklist"
USER_COUNTS_HASH = "date:adv:userid:click"
CITY_COUNTS_HASH = "date:area:city:ads"
TOP_ADS_PREFIX = "top3_ads_per_day:"

# Columns that follow the date in a counter key. Underscores in their values are not escaped.
USER_KEY_PARTS = ("ad_id", "user_id")
CITY_KEY_PARTS = ("area", "city", "ad_id")


def counter_key(*key_columns: str) -> Column:
    """Build a counter key by concatenating ``event_day`` and the given columns with underscores."""
    return concat_ws("_", col("event_day").cast("string"), *key_columns)


def parse_counter_day(key: ColumnOrName) -> Column:
    """Parse the date prefix of a counter key. Returns null for a malformed key."""
    return parse_day(substring_index(key, "_", 1))


def top_ads_key(day: ColumnOrName) -> Column:
    """Build the key of the hash that stores a day's top ads by area."""
    return concat(lit(TOP_ADS_PREFIX), as_column(day).cast("string"))


def parse_top_ads_day(key: ColumnOrName) -> Column:
    """Parse the date from a top-ads key. Returns null for a malformed key."""
    key = as_column(key)
    return when(
        key.startswith(TOP_ADS_PREFIX),
        parse_day(substr(key, lit(len(TOP_ADS_PREFIX) + 1))),
    )


def ranked_ads_json(as_list: bool = False) -> Column:
    """Aggregate over a few ranked ads: ``{"3":9,"1":5}`` in rank order, or ``[{"3":9},{"1":5}]`` as a list."""
    ranked_ads = sort_array(collect_list(struct("rank", "ad_id", "click_count")))
    if as_list:
        return to_json(
            transform(ranked_ads, lambda ad: create_map(ad["ad_id"], ad["click_count"]))
        )
    return to_json(map_from_arrays(ranked_ads["ad_id"], ranked_ads["click_count"]))
