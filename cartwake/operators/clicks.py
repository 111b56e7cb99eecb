"""Parsing of the ad log into clicks. All functions support both batch and streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, format_string, when

from cartwake.functions.columns import pushdown_barrier, assert_condition
from cartwake.functions.records import (
    parse_click_fields,
    line_reject_reason,
    split_line,
)
from cartwake.functions.times import utc_day

# The grain at which clicks count towards a ban.
BAN_KEY = ("event_day", "ad_id", "user_id")

CLICK_SCHEMA = (
    "log_partition long, log_offset long, arrived_at timestamp, event_time timestamp, event_day date, "
    "area string, city string, user_id string, ad_id string"
)
REJECT_SCHEMA = "log_partition long, log_offset long, line string, reason string"


def parse_records(log: DataFrame) -> DataFrame:
    """Parse each log record into click columns. Invalid records get null values and a rejection ``reason``."""
    columns = {
        name: when(col("reason").isNull(), value)
        for name, value in parse_click_fields("_fields").items()
    }
    return (
        log.withColumn("_fields", pushdown_barrier(split_line("line")))
        .withColumn("reason", pushdown_barrier(line_reject_reason("_fields")))
        .withColumns(columns)
        .withColumn("event_day", utc_day("event_time"))
        .drop("_fields")
    )


def filter_valid_records(records: DataFrame) -> DataFrame:
    """Return the parsed records that are valid clicks."""
    return records.where(col("reason").isNull()).drop("line", "reason")


def filter_rejected_records(records: DataFrame) -> DataFrame:
    """Return the rejected records with their raw line and rejection reason."""
    return records.where(col("reason").isNotNull()).select(
        "log_partition", "log_offset", "line", "reason"
    )


def parse_clicks(log: DataFrame, strict: bool = False) -> DataFrame:
    """Parse a log into clicks: partition, offset, arrival time, ``event_time``, ``event_day`` and four string fields.

    Invalid records are dropped. With ``strict``, an invalid record fails the query, reporting its partition and offset.
    """
    records = parse_records(log)
    if not strict:
        return filter_valid_records(records)
    error_msg = format_string(
        "offset %d of partition %d is no click: %s",
        "log_offset",
        "log_partition",
        "reason",
    )
    return records.where(assert_condition(col("reason").isNull(), error_msg)).drop(
        "line", "reason"
    )
