"""The feedback loop between click counters and the blacklist.

Bans take effect at the end of each epoch-aligned arrival-time interval. The interval in which a counter reaches the
threshold is still counted in full, and the user's subsequent clicks on any ad are dropped.

A *tick* is a count of ``clicks`` for one user, counter and interval, with ``arrived_at`` set to the interval start. All
ticks are retained. When a batch contains an interval at or before a user's latest known one, that user's state is
rolled back to that interval and replayed, which may change the ban time. Bans and counters are therefore independent
of micro-batch boundaries.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    lead,
    lit,
    substring_index,
    unix_micros,
    zeroifnull,
)

from cartwake.functions.columns import sum_if
from cartwake.functions.times import floor_time, add_seconds, utc_day
from cartwake.operators.skew import (
    HotKeys,
    find_hot_keys,
    collapse_hot_duplicates,
    salted_join,
)
from cartwake.parallel import run_concurrently
from cartwake.settings import BAN_THRESHOLD, BATCH_SECONDS
from cartwake.sinks.batch_tables import AppendTable, KeyedTable
from cartwake.workspace import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

# `banned_at` is null for externally blacklisted users. Once they are listed, their clicks are dropped regardless of
# arrival time.
BLACKLIST_SCHEMA = "user_id string, banned_at timestamp"


def to_blacklist_rows(users: DataFrame) -> DataFrame:
    """Convert externally blacklisted users to blacklist rows with a null ``banned_at``."""
    return users.select("user_id", lit(None).cast("timestamp").alias("banned_at"))


def _with_accepted_flag(
    df: DataFrame, bans: DataFrame, hot_users: HotKeys
) -> DataFrame:
    """Add an ``accepted`` flag to each row. The blacklist is unbounded, so the join has no broadcast hint."""
    joined = salted_join(df, bans.withColumn("_banned", lit(True)), hot_users, "left")
    is_accepted = coalesce(
        col("arrived_at") < col("banned_at"), col("_banned").isNull()
    )
    return joined.select(*df.columns, is_accepted.alias("accepted"))


def drop_banned(df: DataFrame, bans: DataFrame, hot_users: HotKeys) -> DataFrame:
    """Keep the rows whose user is not banned or whose ``arrived_at`` is before the ban."""
    return _with_accepted_flag(df, bans, hot_users).where("accepted").drop("accepted")


def get_out_of_order_history(
    history: AppendTable, new_rows: DataFrame, join_key: Column, batch_id: int
) -> DataFrame | None:
    """Return rows from previous batches that arrived at or after the earliest new row with the same ``join_key``.

    Returns ``None`` if there are none. When records are in arrival order, this reads at most the last interval.
    """
    if not history.has_history(batch_id):
        return None
    first_arrivals, metrics = materialize_with_metrics(
        new_rows.groupBy(join_key.alias("_owner")).agg(
            F.min("arrived_at").alias("_since")
        ),
        earliest=F.min(unix_micros("_since")),
    )
    if metrics["earliest"] is None:
        return None
    recent = history.read_since(
        "arrived_at", metrics["earliest"], before=batch_id
    ).withColumn("_owner", join_key)
    out_of_order = salted_join(
        recent, first_arrivals, find_hot_keys(recent, "_owner")
    ).where("arrived_at >= _since")
    out_of_order, row_count = materialize_with_count(
        out_of_order.select(*history.schema.names)
    )
    return out_of_order if row_count else None


@dataclass(frozen=True)
class BanRule:
    """Counts clicks by the key of ``counters`` and bans users who click with a counter at or above the threshold.

    Each counter has a ``click_count`` and, if it was stored before the stream started, its initial value as ``seed``.
    """

    ticks: AppendTable
    counters: KeyedTable
    blacklist: KeyedTable
    threshold: int = BAN_THRESHOLD
    interval_seconds: int = BATCH_SECONDS

    def apply(
        self,
        clicks: DataFrame,
        hot_users: HotKeys,
        batch_id: int,
        external_blacklist: DataFrame | None = None,
    ) -> None:
        """Update the blacklist and the counters with a micro-batch.

        Users in ``external_blacklist`` who are not already banned are banned starting with this batch.
        """
        interval_start = floor_time("arrived_at", self.interval_seconds)
        binned_clicks = clicks.withColumns(
            {"arrived_at": interval_start, "arrival_day": utc_day(interval_start)}
        )
        grain = [name for name in self.ticks.schema.names if name != "clicks"]
        new_ticks = collapse_hot_duplicates(
            binned_clicks.select(*grain), hot_users, "clicks"
        )
        run_concurrently(
            self.ticks.spark,
            lambda: self.ticks.append(new_ticks, batch_id),
            lambda: self._play(new_ticks, hot_users, batch_id, external_blacklist),
        )

    def accepted(self, clicks: DataFrame, hot_users: HotKeys) -> DataFrame:
        """Filter clicks against the current blacklist."""
        return drop_banned(clicks, self.blacklist.covering(clicks), hot_users)

    def revoked(
        self, accepted_table: AppendTable, hot_users: HotKeys, batch_id: int
    ) -> DataFrame:
        """Return previously accepted clicks that this batch's bans retroactively reject."""
        bans = (
            self.blacklist.changes(batch_id)
            .dropna()
            .withColumnRenamed("banned_at", "arrived_at")
        )
        post_ban_clicks = get_out_of_order_history(
            accepted_table, bans, col("user_id"), batch_id
        )
        if post_ban_clicks is None:
            return accepted_table.read().limit(0)
        return drop_banned(
            post_ban_clicks, self.blacklist.matching(bans, before=batch_id), hot_users
        )

    def _play(
        self,
        new_ticks: DataFrame,
        hot_users: HotKeys,
        batch_id: int,
        external_blacklist: DataFrame | None,
    ) -> None:
        if self.blacklist.has(batch_id) and self.counters.has(batch_id):
            return
        # Concatenated counter keys can only collide for users whose ids share the last underscore-delimited segment.
        join_key = (
            col("user_id")
            if "user_id" in self.counters.key
            else substring_index("user_id", "_", -1)
        )
        replay_ticks = get_out_of_order_history(
            self.ticks, new_ticks, join_key, batch_id
        )
        external_bans = self._newly_listed(external_blacklist, batch_id)
        affected_ticks = (
            new_ticks if replay_ticks is None else new_ticks.unionByName(replay_ticks)
        )
        active_bans = self.blacklist.covering(affected_ticks, before=batch_id).union(
            external_bans
        )
        ticks, rolled_back_bans = new_ticks.withColumn("counted", lit(False)), None
        if replay_ticks is not None:
            replay_ticks = materialize(
                _with_accepted_flag(
                    replay_ticks, active_bans, hot_users
                ).withColumnRenamed("accepted", "counted")
            )
            ticks, rolled_back_bans = ticks.unionByName(replay_ticks), active_bans.join(
                replay_ticks.where("counted"), "user_id", "left_semi"
            )
            active_bans = active_bans.join(rolled_back_bans, "user_id", "left_anti")
        stored_counters = self.counters.matching(affected_ticks, before=batch_id)
        ticks, keys_may_collide = self._count(
            drop_banned(ticks, active_bans, hot_users), stored_counters
        )
        bans = (
            self._settle_bans(ticks, hot_users)
            if keys_may_collide
            else self._first_crossings(ticks)
        )
        counts, recomputed_counts = self._last_totals(ticks, bans, hot_users), None
        if keys_may_collide or replay_ticks is not None:
            counts = materialize(self._recount(ticks, bans, hot_users))
            counts, recomputed_counts = counts.where(
                "seed IS NOT NULL OR click_count > 0"
            ), counts.where("counted")
        run_concurrently(
            self.ticks.spark,
            lambda: self.blacklist.upsert(
                bans.union(external_bans), batch_id, replacing=rolled_back_bans
            ),
            lambda: self.counters.upsert(counts, batch_id, replacing=recomputed_counts),
        )

    def _newly_listed(
        self, external_blacklist: DataFrame | None, batch_id: int
    ) -> DataFrame:
        """Return the external bans added in this batch. A replayed batch reuses those of its first attempt."""
        if self.blacklist.has(batch_id):
            return self.blacklist.changes(batch_id).where(col("banned_at").isNull())
        existing_bans = self.blacklist.read()
        return (
            existing_bans.limit(0)
            if external_blacklist is None
            else to_blacklist_rows(
                external_blacklist.join(existing_bans, "user_id", "left_anti")
            )
        )

    def _count(self, ticks: DataFrame, counters: DataFrame) -> tuple[DataFrame, bool]:
        """Add each counter's running ``total`` and its value before these ticks, ``stored``.

        Also returns whether two users may share a counter, which can happen with a concatenated key if an ad id
        contains an underscore.
        """
        key_columns = self.counters.key
        rolled_back_clicks = F.sum(col("clicks") * col("counted").cast("long")).over(
            Window.partitionBy(*key_columns)
        )
        ticks = ticks.join(counters, key_columns, "left").withColumn(
            "stored", zeroifnull("click_count") - rolled_back_clicks
        )
        ticks, metrics = materialize_with_metrics(
            self._with_totals(ticks.drop("click_count", "arrival_day")),
            ambiguous=count_if(col("ad_id").contains("_")),
        )
        return ticks, "user_id" not in key_columns and metrics["ambiguous"] > 0

    def _with_totals(self, ticks: DataFrame) -> DataFrame:
        """Add the running ``total`` at the end of each tick's interval, and the counter's ``next_arrival`` time.

        Hot users are pre-aggregated to one tick per counter and interval.
        """
        arrival_window = Window.partitionBy(*self.counters.key).orderBy("arrived_at")
        running_total = col("stored") + F.sum("clicks").over(arrival_window)
        return ticks.withColumns(
            {
                "total": running_total,
                "next_arrival": lead("arrived_at").over(arrival_window),
            }
        )

    def _last_totals(
        self, ticks: DataFrame, new_bans: DataFrame, hot_users: HotKeys
    ) -> DataFrame:
        """Take each single-user counter's final value from its last tick before any ban, avoiding an aggregation."""
        arrived_at = col("arrived_at")
        next_arrival = col("next_arrival")
        banned_at = col("banned_at")
        is_last = (banned_at.isNull() | (arrived_at < banned_at)) & (
            next_arrival.isNull() | (next_arrival >= banned_at)
        )
        return (
            salted_join(ticks, new_bans, hot_users, "left")
            .where(is_last)
            .withColumnRenamed("total", "click_count")
        )

    def _recount(
        self, ticks: DataFrame, new_bans: DataFrame, hot_users: HotKeys
    ) -> DataFrame:
        """Recompute shared or rolled-back counters from their accepted ticks. A count may drop to zero."""
        return (
            _with_accepted_flag(ticks, new_bans, hot_users)
            .groupBy(*self.counters.key, "seed")
            .agg(
                (F.max("stored") + sum_if(col("accepted"), "clicks")).alias(
                    "click_count"
                ),
                bool_or("counted").alias("counted"),
            )
        )

    def _first_crossings(self, ticks: DataFrame) -> DataFrame:
        """Return one ban per user, at the end of the first interval in which a running total reaches the threshold."""
        interval_end = add_seconds(F.min("arrived_at"), self.interval_seconds)
        return (
            ticks.where(col("total") >= self.threshold)
            .groupBy("user_id")
            .agg(interval_end.alias("banned_at"))
        )

    def _settle_bans(self, ticks: DataFrame, hot_users: HotKeys) -> DataFrame:
        """Iterate bans to a fixed point. With shared counters, one user's ban can delay or prevent another's.

        Each iteration recounts without the clicks dropped by the previous iteration's bans. This converges because
        it gets at least the next ban in chronological order right.
        """
        zero_click_ticks = ticks.withColumn("clicks", lit(0))
        bans = materialize(self._first_crossings(ticks))
        while True:
            recounted_ticks = self._with_totals(
                drop_banned(ticks, bans, hot_users).union(zero_click_ticks)
            )
            updated_bans = materialize(self._first_crossings(recounted_ticks))
            if updated_bans.subtract(bans).union(bans.subtract(updated_bans)).isEmpty():
                return updated_bans
            bans = updated_bans
