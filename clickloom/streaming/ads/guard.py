"""Click guard that bans users who click one ad too often in a day and blocks their later clicks.

The job's output filters its own input. A streaming plan can't express this feedback loop, so each
micro-batch reads the previous version of the blacklist and counters and writes a new one.

Bans take effect at fixed intervals of arrival time (ticks): the tick in which a user reaches the
threshold is counted in full, and all later ticks are blocked. A ban depends only on the user's own
clicks, so it can be computed with a running sum. Weeks of backlog can therefore be processed in one
micro-batch, with the same result as a live run. A record read after a later tick is checked against
the current bans, and is also written to ``stragglers``.
"""

import time
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clickloom.defaults import BAN_THRESHOLD, BATCH_SECONDS
from clickloom.functions.labels import counter_key
from clickloom.functions.times import slot
from clickloom.operators.ad_clicks import CITY_KEYS, COUNTER_KEYS, count_clicks
from clickloom.operators.joins import salted_join
from clickloom.sources.schemas import BLACKLIST, CLICK_COUNTERS
from clickloom.sources.stores import VersionedTable, sum_by_key, keep_latest
from clickloom.sources.topic import TOPIC_PREFIX
from clickloom.streaming.ads.base import opening_table
from clickloom.streaming.ads.ordered import OrderedClickJob
from clickloom.streaming.ads.totals import CITY_TOTAL_SCHEMA
from clickloom.streaming.job import CATCH_UP, Pace, foreach_batch
from clickloom.workspace import cached, materialize


def filter_active_bans(entries: DataFrame) -> DataFrame:
    """Return the blacklist entries whose ban hasn't been lifted."""
    return entries.filter(~F.col("lifted").eqNullSafe(True)).drop("lifted")


def _filter_unblocked(ticks: DataFrame, bans: DataFrame) -> DataFrame:
    joined = salted_join(
        ticks, bans.withColumn("banned", F.lit(True)), ["user_id"], "left"
    )
    before_ban = F.col("tick") <= F.unix_seconds("listed_at")
    return joined.filter(F.col("banned").isNull() | before_ban).select(*ticks.columns)


class ClickGuard(OrderedClickJob):
    """Maintains the ``blacklist`` and the ``counters`` of admitted clicks per day, user and ad."""

    # Extra grouping columns for admitted clicks, in addition to the counter key.
    details: tuple[str, ...] = ()

    def __init__(
        self,
        spark: SparkSession,
        store: str | None = None,
        zone: str = "UTC",
        threshold: int = BAN_THRESHOLD,
        tick_seconds: int = BATCH_SECONDS,
    ):
        super().__init__(spark, store, zone)
        self.threshold = threshold
        self.tick_seconds = tick_seconds
        self.blacklist = self.table(
            "blacklist",
            "user_id string, listed_at timestamp, lifted boolean",
            keep_latest("user_id"),
        )
        self.opening_counters = self.table(
            "opening_counters",
            "counter_key string, click_count long",
            index=["counter_key"],
        )
        self.counters = self.table(
            "counters",
            "day date, user_id string, ad_id string, click_count long",
            keep_latest(*COUNTER_KEYS),
            partition_by=["day"],
            index=["user_id"],
        )
        self._outside_list: Callable[[], DataFrame] | None = None
        self._outside_has_own_bans = False
        self._copy_fresh_until = 0.0

    def open_from(self, source: str) -> "ClickGuard":
        """Seed a new store from ``source`` and, unless it is a topic, sync with its blacklist."""
        bans = opening_table(self.spark, source, BLACKLIST)
        is_new = self.blacklist.latest_version() < 0
        self.blacklist.seed(
            bans.withColumns({"listed_at": F.lit(None), "lifted": F.lit(False)})
        )
        self.opening_counters.seed(opening_table(self.spark, source, CLICK_COUNTERS))
        if not source.startswith(TOPIC_PREFIX):
            self.heed(lambda: opening_table(self.spark, source, BLACKLIST))
        if is_new:
            # If the first batch starts within one tick, it can reuse the blacklist just seeded.
            self._copy_fresh_until = time.monotonic() + self.tick_seconds
        return self

    def heed(
        self, load_blacklist: Callable[[], DataFrame], *, has_own_bans: bool = False
    ) -> None:
        """Before each batch, ban users added to an external blacklist and unban those removed.

        The guard's own bans can be lifted this way only if they are also published to that list.
        """
        self._outside_list, self._outside_has_own_bans = load_blacklist, has_own_bans
        self._copy_fresh_until = 0.0

    def click_writers(self, clicks: DataFrame) -> dict[str, DataStreamWriter]:
        tick = (
            slot(F.unix_seconds("received_at"), self.tick_seconds) * self.tick_seconds
        )
        return {"guard": foreach_batch(clicks.withColumn("tick", tick), self._guard)}

    def result(self) -> DataFrame:
        """Return the blacklist. ``listed_at`` is the ban's tick, or null for external entries."""
        return filter_active_bans(self.settled(self.blacklist))

    def grown_counters(self) -> DataFrame:
        """Return the counters that have been incremented, including their initial counts."""
        key = counter_key().alias("counter_key")
        return self.counters.read().select(*COUNTER_KEYS, key, "click_count")

    def untouched_counters(self) -> DataFrame:
        """Return the initial counters that have never been incremented."""
        return self.opening_counters.read().join(
            self.grown_counters(), "counter_key", "left_anti"
        )

    def all_counters(self) -> DataFrame:
        """Return all counters as ``(counter_key, click_count)``."""
        updated = self.grown_counters().select("counter_key", "click_count")
        return updated.unionByName(self.untouched_counters())

    def settled(self, table: VersionedTable) -> DataFrame:
        """Read ``table`` as of the last fully committed batch; the counters are written last."""
        return table.read(before=max(self.counters.latest_version(), 0) + 1)

    def admit(self, version: int, admitted: DataFrame) -> None:
        """Update the stored aggregates with one batch of admitted clicks."""
        total = (F.max("counted") + F.sum("click_count")).alias("click_count")
        self.counters.write(version, admitted.groupBy(*COUNTER_KEYS).agg(total))

    def _guard(self, version: int, clicks: DataFrame) -> None:
        # Pre-aggregate by tick so that even the hottest counter key fits in one task.
        counts = cached(count_clicks(clicks, *COUNTER_KEYS, *self.details, "tick"))
        tick = F.col("tick")
        self.note_progress(
            version, clicks, tick, *counts.agg(F.min(tick), F.max(tick)).first()
        )

        entries = self._entries_before(version)
        bans = filter_active_bans(entries.drop("changed"))
        cum_sum = F.sum("click_count").over(
            Window.partitionBy(*COUNTER_KEYS).orderBy("tick")
        )
        ticks = self._with_counted(version, counts, _filter_unblocked(counts, bans))
        ticks = cached(
            ticks.withColumn("crosses", F.col("counted") + cum_sum >= self.threshold)
        )

        listed_at = F.timestamp_seconds(F.min(tick)).alias("listed_at")
        breaches = ticks.filter("crosses").groupBy("user_id").agg(listed_at)
        new_bans = breaches.join(bans, "user_id", "left_anti").withColumn(
            "lifted", F.lit(False)
        )
        # A user who is unbanned and reaches the threshold again in the same batch stays banned.
        changes = (
            new_bans.unionByName(entries.filter("changed").drop("changed"))
            .groupBy("user_id")
            .agg(F.max("listed_at").alias("listed_at"), F.min("lifted").alias("lifted"))
        )
        self.admit(
            version,
            _filter_unblocked(
                ticks, filter_active_bans(self.blacklist.write(version, changes))
            ),
        )

    def _entries_before(self, version: int) -> DataFrame:
        """Return the blacklist at the start of a batch, marking external updates as ``changed``."""
        stored = filter_active_bans(self.blacklist.read(before=version))
        just_seeded = version == 1 and time.monotonic() < self._copy_fresh_until
        if self._outside_list is None or just_seeded:
            return stored.withColumns({"lifted": F.lit(False), "changed": F.lit(False)})
        if self.blacklist.latest_version() == version:
            # A replayed batch reuses the bans from its first attempt and ignores later changes.
            return self.blacklist.read().withColumn("changed", F.lit(False))
        external = self._outside_list().select(
            "user_id", F.lit(True).alias("is_listed")
        )
        combined = stored.withColumn("was_listed", F.lit(True)).unionByName(
            external, True
        )
        was_listed, is_listed = (
            F.count(name) > 0 for name in ("was_listed", "is_listed")
        )
        lifted = (
            was_listed
            & ~is_listed
            & (F.max("listed_at").isNull() | F.lit(self._outside_has_own_bans))
        )
        return materialize(
            combined.groupBy("user_id").agg(
                F.when(~lifted, F.max("listed_at")).alias("listed_at"),
                lifted.alias("lifted"),
                (lifted | ~was_listed).alias("changed"),
            )
        )

    def _with_counted(
        self, version: int, keys: DataFrame, ticks: DataFrame
    ) -> DataFrame:
        """Look up the counters for ``keys`` and add each row's pre-batch count as ``counted``."""
        stored = self.counters.lookup(keys.select(*COUNTER_KEYS), before=version)
        initial = self.opening_counters.near(
            keys.select(counter_key().alias("counter_key"))
        )
        return (
            ticks.withColumn("counter_key", counter_key())
            .join(
                initial.withColumnRenamed("click_count", "opening"),
                "counter_key",
                "left",
            )
            .join(
                stored.withColumnRenamed("click_count", "stored"),
                list(COUNTER_KEYS),
                "left",
            )
            .select(
                *ticks.columns,
                F.coalesce("stored", "opening", F.lit(0)).alias("counted"),
            )
        )


class GuardedTotals(ClickGuard):
    """A guard that also maintains per-city ``totals`` of admitted clicks."""

    details = ("area", "city")

    @property
    def totals(self) -> VersionedTable:
        return self.table("totals", CITY_TOTAL_SCHEMA, sum_by_key(*CITY_KEYS))

    def admit(self, version: int, admitted: DataFrame) -> None:
        increments = admitted.groupBy(*CITY_KEYS).agg(
            F.sum("click_count").alias("click_count")
        )
        self.totals.write(version, increments)
        super().admit(version, admitted)

    def result(self) -> DataFrame:
        return self.settled(self.totals)


def ad_guard_blacklist(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    opening: str | None = None,
    threshold: int = BAN_THRESHOLD,
    zone: str = "UTC",
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Ban and block users who click one ad too often in a day, and return the blacklist.

    A new store is seeded with the blacklist and counters of ``opening`` (default: ``source``).
    """
    guard = ClickGuard(spark, store, zone, threshold, pace.interval_seconds)
    return guard.open_from(opening or source).run_on(source, pace)


def ad_guard_counters(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    opening: str | None = None,
    threshold: int = BAN_THRESHOLD,
    zone: str = "UTC",
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Run the guard and return its counters per day, user and ad, excluding blocked clicks."""
    guard = ClickGuard(spark, store, zone, threshold, pace.interval_seconds)
    guard.open_from(opening or source).run_on(source, pace)
    return guard.grown_counters()


def ad_guarded_totals_stream(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    opening: str | None = None,
    threshold: int = BAN_THRESHOLD,
    zone: str = "UTC",
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain daily ad totals per area and city, excluding clicks blocked by the guard."""
    guard = GuardedTotals(spark, store, zone, threshold, pace.interval_seconds)
    return guard.open_from(opening or source).run_on(source, pace)
