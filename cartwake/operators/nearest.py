"""As-of joins that match each row to the nearest earlier or later event without generating row-event pairs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, unix_millis, when

from cartwake.operators.ordered import OrderedGroups
from cartwake.operators.skew import HotKeys


def asof_join_forward(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    within_ms: tuple[int, int],
    hot_keys: HotKeys | None = None,
) -> OrderedGroups:
    """Match each row to the earliest event with the same keys that occurs ``within_ms`` later (bounds inclusive).

    The ``match`` struct holds the event's non-key columns, or null if there is no match. Timestamp ties are broken
    by those columns in ascending order. Null keys never match.
    """
    return _asof_join(df, events, keys, time_col, within_ms, hot_keys, direction=1)


def asof_join_backward(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    within_ms: tuple[int, int],
    hot_keys: HotKeys | None = None,
) -> OrderedGroups:
    """Like :func:`asof_join_forward`, but match the latest event that occurs ``within_ms`` earlier."""
    return _asof_join(df, events, keys, time_col, within_ms, hot_keys, direction=-1)


def _asof_join(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    within_ms: tuple[int, int],
    hot_keys: HotKeys | None,
    direction: int,
) -> OrderedGroups:
    """Union rows and events, then scan opposite to the search direction, tracking the nearest event."""
    min_gap_ms, max_gap_ms = within_ms
    signed_time_ms = unix_millis(time_col) * direction
    event_struct = struct(
        time_col, *(name for name in events.columns if name not in (*keys, time_col))
    )
    probe_rows = df.withColumns(
        {"_sweep": -(signed_time_ms + min_gap_ms), "_asks": lit(True)}
    )
    event_rows = events.dropna(subset=list(keys)).select(
        *keys,
        (-signed_time_ms).alias("_sweep"),
        lit(False).alias("_asks"),
        event_struct.alias("_event"),
    )
    timeline = probe_rows.unionByName(event_rows, allowMissingColumns=True)
    candidate = when(
        ~col("_asks"),
        struct((-col("_sweep")).alias("place"), col("_event").alias("event")),
    )
    match = when(
        col("_nearest.place") - signed_time_ms <= max_gap_ms, col("_nearest.event")
    )

    def extract_matches(scanned: DataFrame) -> DataFrame:
        return (
            scanned.where("_asks")
            .withColumn("match", match)
            .drop("_sweep", "_asks", "_event", "_nearest")
        )

    groups = OrderedGroups.of(timeline, keys, ["_sweep", "_asks"], hot=hot_keys)
    return groups.running_min("_nearest", candidate).transform(extract_matches)
