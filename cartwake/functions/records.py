"""Parsing and formatting of ad-click log lines: ``<epoch ms> <area> <city> <user id> <ad id>``.

Fields are separated by single spaces and may be empty. Trailing spaces and extra fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat_ws,
    get,
    lit,
    rtrim,
    size,
    split,
    timestamp_millis,
    unix_millis,
    when,
)

from cartwake.functions.columns import ColumnOrName, as_column

TEXT_FIELDS = ("area", "city", "user_id", "ad_id")

_FIELD_COUNT = 1 + len(TEXT_FIELDS)


def split_line(line: ColumnOrName) -> Column:
    """Split a line into its first five fields, followed by the unsplit remainder if there is one."""
    return split(rtrim(line), " ", _FIELD_COUNT + 1)


def line_reject_reason(fields: ColumnOrName) -> Column:
    """Return the reject reason for a split line (``no_line``, ``too_few_fields`` or ``bad_time``), or null if valid."""
    fields = as_column(fields)
    return (
        when(
            size(fields) >= _FIELD_COUNT,
            when(~fields[0].rlike(r"^[0-9]{1,13}\z"), "bad_time"),
        )
        .when(fields != array(lit("")), "too_few_fields")
        .otherwise("no_line")
    )


def parse_click_fields(fields: ColumnOrName) -> dict[str, Column]:
    """Parse a split click line into typed columns, keyed by column name."""
    text_columns = {
        name: get(fields, index) for index, name in enumerate(TEXT_FIELDS, start=1)
    }
    return {"event_time": timestamp_millis(get(fields, 0).cast("long")), **text_columns}


def format_click_line() -> Column:
    """Serialize ``event_time`` and the four text fields as a log line."""
    return concat_ws(" ", unix_millis("event_time").cast("string"), *TEXT_FIELDS)
