"""The blacklist stream with support for manual bans and unbans (pardons) by operators.

Unbanning lets a user's counters increase again, so a click's outcome depends on all earlier events, and each user's
*events* are processed in order. An event is either a manual edit or all of the user's clicks for one ad and day within
one batch interval. This pre-aggregation bounds the rows per task by time span rather than click volume, even for bots.
Events are stored with their outcomes. When a batch contains out-of-order events for a user, the outcomes from that
point on are retracted and those events are replayed, so clicks and edits may be delivered in any order.
"""

from __future__ import annotations

import operator
from collections import defaultdict
from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    max_by,
    min_by,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from cartwake.functions.times import floor_time, utc_day
from cartwake.jobs import job
from cartwake.operators.clicks import BAN_KEY, parse_records, filter_rejected_records
from cartwake.parallel import run_concurrently
from cartwake.plans.serving.backup import build_ban_entries, read_bans
from cartwake.settings import BAN_THRESHOLD, BATCH_SECONDS
from cartwake.sinks.keyvalue import REDIS_URL_SETTING
from cartwake.sources.feeds import AVAILABLE_NOW_CONFIG, StreamConfig
from cartwake.sources.schemas import BLACKLIST, BLACKLIST_EDITS
from cartwake.sources.tables import read_table
from cartwake.streaming.ban_rule import get_out_of_order_history
from cartwake.streaming.base import AdLogJob, cached

_EVENT_COLUMNS = (
    "user_id",
    "arrived_at",
    "edited_at",
    "edit_id",
    "banned",
    "event_day",
    "ad_id",
)
_OUTCOME_SCHEMA = (
    "user_id string, arrived_at timestamp, edited_at timestamp, edit_id long, banned boolean, event_day date, "
    "ad_id string, clicks long, was_banned boolean, is_banned boolean, accepted long"
)
_USER_TOTAL_EXPRS = {
    "accepted_clicks": "accepted",
    "dropped_clicks": "clicks - accepted",
    "auto_bans": "int(banned IS NULL AND is_banned AND NOT was_banned)",
    "pardons": "int(was_banned AND NOT is_banned)",
}


def _batch_interval_start() -> Column:
    return floor_time(coalesce("arrived_at", "edited_at"), BATCH_SECONDS)


def _event_sort_key() -> Column:
    """Return the event sort key. Within an interval, edits sort before clicks."""
    return struct(
        "arrived_at",
        col("banned").isNull(),
        "edited_at",
        "edit_id",
        "event_day",
        "ad_id",
    )


def apply_ban_events(events: DataFrame, threshold: int) -> DataFrame:
    """Add the ban status before (``was_banned``) and after (``is_banned``) each event, and its ``accepted`` clicks.

    Rows with a null ``arrived_at`` hold a user's initial state, as edits and click counts, and are not returned.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_user = current_interval = None
        is_banned = False
        is_accepting = True
        counts = defaultdict(int)
        for batch in batches:
            numeric_columns = (
                batch["arrived_at"].cast(pa.int64()),
                batch["event_day"].cast(pa.int32()),
                batch["clicks"],
            )
            columns = (
                batch["user_id"],
                batch["banned"],
                batch["ad_id"],
                *numeric_columns,
            )
            banned_before = []
            banned_after = []
            accepted_counts = []
            for user_id, ban_override, ad_id, arrived_at, day, clicks in zip(
                *(column.to_pylist() for column in columns)
            ):
                if user_id != current_user:
                    current_user = user_id
                    current_interval = None
                    is_banned = False
                    is_accepting = True
                    counts = defaultdict(int)
                banned_before.append(is_banned)
                if ban_override is not None:
                    is_banned = ban_override
                else:
                    if arrived_at != current_interval:
                        current_interval = arrived_at
                        is_accepting = not is_banned
                    if is_accepting:
                        counts[day, ad_id] += clicks
                        is_banned |= (
                            arrived_at is not None and counts[day, ad_id] >= threshold
                        )
                banned_after.append(is_banned)
                accepted_counts.append(clicks if is_accepting else 0)
            for name, values in (
                ("was_banned", banned_before),
                ("is_banned", banned_after),
                ("accepted", accepted_counts),
            ):
                batch = batch.append_column(name, pa.array(values))
            yield batch.filter(batch["arrived_at"].is_valid())

    sorted_events = (
        events.select(*_EVENT_COLUMNS, "clicks")
        .repartition("user_id")
        .sortWithinPartitions("user_id", _event_sort_key())
    )
    return sorted_events.mapInArrow(process_partition, _OUTCOME_SCHEMA)


class EditableBlacklist(AdLogJob):
    """Maintains the blacklist, click counts per day, ad and user, and per-user totals. Unbanning does not reset counts.

    With ``watch_mirror``, operators may also edit the Redis mirror's ban set directly. Every batch then reads the full
    set and treats differences from the blacklist as edits effective from the end of the batch's first interval.
    """

    name = "blacklist_pardons"

    def __init__(
        self,
        spark: SparkSession,
        store: str | None = None,
        threshold: int = BAN_THRESHOLD,
        watch_mirror: bool = False,
    ) -> None:
        super().__init__(spark, store)
        if watch_mirror and not self.mirror:
            raise ValueError(f"there is no mirror to watch; set {REDIS_URL_SETTING}")
        self.threshold = threshold
        self.watch_mirror = watch_mirror
        self.mirror_edits = self.append_table(
            "mirror_edits", BLACKLIST_EDITS.schema.toDDL()
        )
        self.rejected_edits = self.append_table(
            "edit_quarantine", BLACKLIST_EDITS.schema.toDDL()
        )
        self.events = self.keyed_table(
            "events",
            f"{_OUTCOME_SCHEMA}, arrival_day date",
            ["arrival_day", *_EVENT_COLUMNS],
            day="arrival_day",
        )
        counts_schema = "event_day date, ad_id string, user_id string, click_count long"
        self.counters = self.keyed_table(
            "user_counts", counts_schema, BAN_KEY, day="event_day", index=BAN_KEY
        )
        totals_schema = ", ".join(
            ["user_id string", *(f"{name} long" for name in _USER_TOTAL_EXPRS)]
        )
        self.totals = self.keyed_table(
            "user_totals", totals_schema, ["user_id"], index=["user_id"]
        )
        self.blacklist = self.keyed_table(
            "blacklist", "user_id string", ["user_id"], index=["user_id"]
        )

    def seed(self, users: DataFrame) -> None:
        """Seed the blacklist with these users, unless it is already initialized."""
        self.seed_table(self.blacklist, users, build_ban_entries(users))

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"records": self.each_batch(stream, self.process)}

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Process a micro-batch of the stream returned by :func:`union_records_and_edits`."""
        with cached(batch) as records:
            run_concurrently(
                self.spark,
                lambda: self._apply(records.where("reason IS NULL"), batch_id),
                lambda: self.quarantine.append(
                    filter_rejected_records(records.where("NOT is_edit")), batch_id
                ),
                lambda: self.rejected_edits.append(
                    records.where("is_edit AND reason IS NOT NULL"), batch_id
                ),
            )

    def _edits_in_mirror(self, records: DataFrame, batch_id: int) -> DataFrame:
        """Return additions to and removals from the live ban set as edits. Retries reuse the first attempt's diff."""
        if not self.mirror_edits.has(batch_id):
            (first_interval_start,) = records.agg(
                F.min(unix_seconds(_batch_interval_start()))
            ).first()
            live_bans = read_bans(self.mirror)
            stored_bans = self.blacklist.read()
            signed_bans = live_bans.withColumn("side", lit(1)).union(
                stored_bans.withColumn("side", lit(-1))
            )
            ban_diff = (
                signed_bans.groupBy("user_id")
                .agg(F.sum("side").alias("side"))
                .where("side <> 0")
            )
            effective_at = timestamp_seconds(
                lit(first_interval_start).cast("long") + BATCH_SECONDS
            )
            edits = ban_diff.withColumns(
                {
                    "edit_id": lit(batch_id),
                    "edited_at": effective_at,
                    "banned": col("side") > 0,
                }
            )
            self.mirror_edits.append(edits.dropna(), batch_id)
        return self.mirror_edits.changes(batch_id).withColumn("is_edit", lit(True))

    def _apply(self, records: DataFrame, batch_id: int) -> None:
        if self.watch_mirror:
            records = records.unionByName(
                self._edits_in_mirror(records, batch_id), allowMissingColumns=True
            )
        new_events = records.withColumn("arrived_at", _batch_interval_start()).select(
            *_EVENT_COLUMNS, expr("bigint(NOT is_edit) AS clicks")
        )
        replay_events = get_out_of_order_history(
            self.events, new_events, col("user_id"), batch_id
        )
        replay_events = (
            self.events.read().limit(0) if replay_events is None else replay_events
        )
        if not self.events.has(batch_id):
            outcomes = apply_ban_events(
                self._with_starting_points(new_events, replay_events, batch_id),
                self.threshold,
            )
            self.events.upsert(
                outcomes.withColumn("arrival_day", utc_day("arrived_at")), batch_id
            )
        outcomes = self.events.changes(batch_id)
        signed_outcomes = outcomes.withColumn("sign", lit(1)).unionByName(
            replay_events.withColumn("sign", lit(-1))
        )
        count_deltas = (
            signed_outcomes.where("accepted > 0")
            .groupBy(*BAN_KEY)
            .agg(expr("sum(sign * accepted) AS click_count"))
        )
        total_aggs = (
            expr(f"sum(sign * ({sql_expr})) AS {name}")
            for name, sql_expr in _USER_TOTAL_EXPRS.items()
        )
        latest_status = outcomes.groupBy("user_id").agg(
            max_by("is_banned", _event_sort_key()).alias("is_banned")
        )
        previously_banned = self.blacklist.covering(new_events, before=batch_id)
        newly_banned = latest_status.where("is_banned").join(
            previously_banned, "user_id", "left_anti"
        )
        newly_unbanned = latest_status.where("NOT is_banned").join(
            previously_banned, "user_id", "left_semi"
        )
        run_concurrently(
            self.spark,
            lambda: self.counters.add(count_deltas, batch_id, drop_zeros=True),
            lambda: self.totals.add(
                signed_outcomes.groupBy("user_id").agg(*total_aggs), batch_id
            ),
            lambda: self.blacklist.upsert(
                newly_banned, batch_id, replacing=newly_unbanned
            ),
        )
        if self.mirror:
            self.mirror.put(build_ban_entries(self.blacklist.changes(batch_id)))
            self.mirror.remove(build_ban_entries(self.blacklist.removals(batch_id)))

    def _with_starting_points(
        self, new_events: DataFrame, replay_events: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return the events to process, plus each user's ban status and counts before the earliest of them."""
        events = new_events.union(replay_events.select(*new_events.columns))
        dfs = [
            events.groupBy(*_EVENT_COLUMNS).agg(F.sum("clicks").alias("clicks")),
            self.blacklist.matching(new_events, before=batch_id).selectExpr(
                "user_id", "0L AS edit_id", "true AS banned"
            ),
            replay_events.groupBy("user_id").agg(
                expr("1L AS edit_id"),
                min_by("was_banned", _event_sort_key()).alias("banned"),
            ),
            self.counters.matching(events, before=batch_id).withColumnRenamed(
                "click_count", "clicks"
            ),
            replay_events.where("accepted > 0")
            .groupBy(*BAN_KEY)
            .agg(expr("-sum(accepted) AS clicks")),
        ]
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), dfs
        ).fillna(0, "clicks")

    def result(self) -> DataFrame:
        users = (
            self.blacklist.read()
            .withColumn("banned", lit(True))
            .join(self.totals.read(), "user_id", "full")
        )
        return users.fillna(False).fillna(0)


def union_records_and_edits(ad_log: DataFrame, edits: DataFrame) -> DataFrame:
    """Union parsed log records and blacklist edits into one stream. Invalid rows have a non-null ``reason``."""
    is_complete = reduce(
        operator.and_, (col(name).isNotNull() for name in edits.columns)
    )
    edits = edits.withColumns(
        {"is_edit": lit(True), "reason": when(~is_complete, "null_field")}
    )
    return (
        parse_records(ad_log)
        .withColumn("is_edit", lit(False))
        .unionByName(edits, allowMissingColumns=True)
    )


@job
def stream_blacklist_pardons(
    spark: SparkSession,
    source: str,
    edits: str | None = None,
    store: str | None = None,
    threshold: int = BAN_THRESHOLD,
    watch_mirror: bool = False,
    feed: StreamConfig = AVAILABLE_NOW_CONFIG,
) -> DataFrame:
    """Run the blacklist stream, applying manual bans and unbans from operators.

    An unbanned user is banned again by the next click on a counter that has reached the threshold. Edits are read
    from ``edits`` if given, otherwise from ``source``. Consumer settings such as ``group.id`` are part of the source
    specification.
    """
    stream_job = EditableBlacklist(spark, store, threshold, watch_mirror)
    stream_job.seed(read_table(spark, source, BLACKLIST))
    records_and_edits = union_records_and_edits(
        feed.open(spark, source), feed.open(spark, edits or source, BLACKLIST_EDITS)
    )
    return stream_job.run(records_and_edits, feed)
