"""Gap-based sessionization of time spans.

Events in the same epoch-aligned bucket, as wide as the inactivity gap, always belong to the same session. Callers
therefore pre-aggregate each bucket into a span, so window sizes grow with the time range, not a key's event count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_if, lit

from cartwake.functions.times import millis_between


def overall_span() -> list[Column]:
    """Return aggregate expressions for the earliest ``started_at`` and latest ``ended_at`` of a group of spans."""
    return [
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
    ]


def sessionize_spans(
    spans: DataFrame, keys: Sequence[str], gap_seconds: int, output_col: str
) -> DataFrame:
    """Assign a 1-based session number per key to spans with ``started_at`` and ``ended_at``.

    A new session starts after a gap of more than ``gap_seconds``. Spans may overlap or be duplicated.
    """
    window = Window.partitionBy(*keys).orderBy("started_at")
    max_prior_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = coalesce(
        millis_between(max_prior_end, "started_at") > gap_seconds * 1000, lit(True)
    )
    return (
        spans.withColumn("_opens", is_new_session)
        .withColumn(output_col, count_if("_opens").over(window))
        .drop("_opens")
    )


def expand_to_session_bounds(
    spans: DataFrame, keys: Sequence[str], gap_seconds: int
) -> DataFrame:
    """Replace each span's ``started_at`` and ``ended_at`` with those of its session."""
    session_window = Window.partitionBy(*keys, "_stretch")
    bounds = {
        "started_at": F.min("started_at").over(session_window),
        "ended_at": F.max("ended_at").over(session_window),
    }
    return (
        sessionize_spans(spans, keys, gap_seconds, "_stretch")
        .withColumns(bounds)
        .drop("_stretch")
    )
