"""Saved report parameters (conditions), stored as a table so that one job can run a report for all of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    explode,
    format_string,
    get,
    left,
    lit,
    posexplode,
    sequence,
    split,
    struct,
    transform,
    when,
)

from cartwake.functions.json_text import parse_json_fields
from cartwake.sinks.console import print_lines
from cartwake.sources.schemas import CONDITIONS
from cartwake.sources.tables import read_table

DATE_RANGE_COLUMNS = ("start_date", "end_date")

_DATE_STRING_LENGTH = len("yyyy-MM-dd")


def parse_conditions(raw_conditions: DataFrame) -> DataFrame:
    """Parse each condition's JSON into ``start_date``, ``end_date`` and ``page_flow``, with a ``readable`` flag.

    An empty date means that the range is unbounded on that side.
    """
    parsed = raw_conditions.withColumn(
        "members",
        parse_json_fields("params_json", "startDate", "endDate", "targetPageFlow"),
    )
    return parsed.select(
        "condition_name",
        col("members").isNotNull().alias("readable"),
        coalesce("members.startDate", lit("")).alias("start_date"),
        coalesce("members.endDate", lit("")).alias("end_date"),
        col("members.targetPageFlow").alias("page_flow"),
    )


def read_conditions(spark: SparkSession, source: str) -> DataFrame:
    """Read a source's valid conditions. Malformed ones are skipped and reported on stdout."""
    conditions = parse_conditions(read_table(spark, source, CONDITIONS))
    warning_message = format_string(
        "condition %s is skipped: its settings are not a JSON object", "condition_name"
    )
    print_lines(
        conditions.where(~col("readable")).select(warning_message.alias("line"))
    )
    return conditions.where("readable").drop("readable")


def booking() -> Column:
    """Wrap the ``date`` column in a struct to use it as a null-safe join key."""
    return struct("date").alias("booking")


def join_dates_to_ranges(date_keys: DataFrame, conditions: DataFrame) -> DataFrame:
    """Join each distinct ``booking`` date key to every distinct condition date range that contains it.

    Any string between two bounds starts with their common prefix, so the range join can run as an equi-join on prefix.
    """
    start = col("start_date")
    end = col("end_date")
    day = col("booking.date")
    prefix_lengths = sequence(lit(0), lit(_DATE_STRING_LENGTH))
    common_prefix_length = array_max(
        F.filter(
            prefix_lengths, lambda length: left(start, length) == left(end, length)
        )
    )
    ranges = (
        conditions.select(*DATE_RANGE_COLUMNS)
        .distinct()
        .withColumn("stem", left(start, common_prefix_length))
    )
    prefixes = array_distinct(
        transform(prefix_lengths, lambda length: left(coalesce(day, lit("")), length))
    )
    date_prefixes = (
        date_keys.select("booking").distinct().withColumn("stem", explode(prefixes))
    )
    return (
        date_prefixes.join(ranges, "stem")
        .where(((start == "") | (day >= start)) & ((end == "") | (day <= end)))
        .drop("stem")
    )


def explode_condition_transitions(conditions: DataFrame) -> DataFrame:
    """Return one row per condition and distinct pair of consecutive pages in its flow, with its date range."""

    def parse_page_id(token: Column) -> Column:
        return when(
            token.try_cast("long").cast("string") == token, token.try_cast("long")
        )

    flows = conditions.withColumn(
        "pages", transform(split("page_flow", ","), parse_page_id)
    )
    steps = flows.select("*", posexplode("pages").alias("place", "from_page"))
    to_page = get("pages", col("place") + 1).alias("to_page")
    return (
        steps.select("condition_name", *DATE_RANGE_COLUMNS, "from_page", to_page)
        .dropna()
        .distinct()
    )
