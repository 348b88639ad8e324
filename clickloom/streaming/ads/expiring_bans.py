"""A click guard with expiring bans that records each ban and how many clicks it blocked.

Clicks are evaluated individually in arrival order. A banned user's click is blocked. Any other
click increments its (day, user, ad) counter and triggers a ban if the counter has reached the
threshold. Counters never reset. An out-of-order record is evaluated when it is read, and is also
written to ``stragglers``.

The start of a user's next ban depends on when the previous one expired. Rather than scan each
user's clicks sequentially in one task, a batch iterates, finding the next ban for all users in each
pass. A live batch is shorter than a ban and needs one pass; a backlog needs at most one pass per
ban duration.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clickloom.defaults import BAN_THRESHOLD
from clickloom.functions.times import HOUR, slot
from clickloom.operators.ad_clicks import COUNTER_KEYS, count_clicks
from clickloom.operators.joins import salted_join
from clickloom.operators.ranking import top_per_group
from clickloom.sources.stores import sum_by_key
from clickloom.streaming.ads.ordered import OrderedClickJob
from clickloom.streaming.job import CATCH_UP, Pace, foreach_batch
from clickloom.workspace import cached, materialize_with_metrics

_BAN_COLUMNS = ("record_id", "user_id", "ad_id", "banned_at", "expires_at")
_ARRIVAL_ORDER = ("received_at", "record_id")
_MICROS_PER_SECOND = 1_000_000


def _with_blocking_ban(clicks: DataFrame, bans: DataFrame, ban_hours: int) -> DataFrame:
    """Add the ``ban`` that blocks each click, if any, joining on user and arrival time slot.

    Spark decides whether to broadcast from the size of the bans before they are exploded by slot.
    Slots are as long as a ban, so each ban yields only two rows. Skewed slots are salted.
    """

    def time_slot(time_col: str) -> Column:
        return slot(F.unix_seconds(time_col), ban_hours * HOUR)

    ban_slot = F.explode(F.sequence(time_slot("banned_at"), time_slot("expires_at")))
    bans_by_slot = (
        bans.select(
            "user_id", ban_slot.alias("slot"), F.struct(*_BAN_COLUMNS).alias("ban")
        )
        .groupBy("user_id", "slot")
        .agg(F.collect_list("ban").alias("bans"))
    )

    def is_blocking(ban: Column) -> Column:
        start = F.struct(
            ban["banned_at"].alias("received_at"), ban["record_id"].alias("record_id")
        )
        return (F.struct(*_ARRIVAL_ORDER) > start) & (
            F.col("received_at") < ban["expires_at"]
        )

    slotted_clicks = clicks.withColumn("slot", time_slot("received_at"))
    joined = salted_join(slotted_clicks, bans_by_slot, ["user_id", "slot"], "left")
    return joined.select(
        *clicks.columns, F.explode_outer(F.filter("bans", is_blocking)).alias("ban")
    )


class ExpiringBans(OrderedClickJob):
    """Maintains the history of ``bans`` and the ``counters`` of unblocked clicks."""

    def __init__(
        self,
        spark: SparkSession,
        store: str | None = None,
        zone: str = "UTC",
        threshold: int = BAN_THRESHOLD,
        ban_hours: int = 24,
    ):
        if ban_hours < 1:
            raise ValueError("A ban has to last at least an hour.")
        super().__init__(spark, store, zone)
        self.threshold = threshold
        self.ban_hours = ban_hours
        # "issued" is 1 for every ban, so that bans with no blocked clicks stay in the table.
        self.bans = self.table(
            "bans",
            "record_id long, user_id string, ad_id string, banned_at timestamp, "
            "expires_at timestamp, blocked_count long, issued long",
            sum_by_key(*_BAN_COLUMNS),
        )
        self.counters = self.table(
            "counters",
            "day date, user_id string, ad_id string, click_count long",
            sum_by_key(*COUNTER_KEYS),
            partition_by=["day"],
            index=["user_id"],
        )

    def click_writers(self, clicks: DataFrame) -> dict[str, DataStreamWriter]:
        return {"bans": foreach_batch(clicks, self._guard)}

    def result(self) -> DataFrame:
        return self.bans.read().drop("issued")

    def _guard(self, version: int, batch: DataFrame) -> None:
        clicks = cached(batch.select(*COUNTER_KEYS, *_ARRIVAL_ORDER))
        arrival_micros = F.unix_micros("received_at")
        min_arrival, max_arrival = clicks.agg(
            F.min(arrival_micros), F.max(arrival_micros)
        ).first()
        self.note_progress(version, batch, arrival_micros, min_arrival, max_arrival)
        batch_start = F.timestamp_micros(F.lit(min_arrival).cast("long"))
        active_bans = self.bans.read(before=version).filter(
            F.col("expires_at") > batch_start
        )
        bans = active_bans.select(*_BAN_COLUMNS, F.lit(0).alias("issued"))
        with_existing_bans = _with_blocking_ban(clicks, bans, self.ban_hours)
        unblocked = with_existing_bans.filter(F.col("ban").isNull()).drop("ban")
        for new_bans in self._new_bans(version, unblocked):
            bans = bans.unionByName(new_bans.withColumn("issued", F.lit(1)))

        with_all_bans = _with_blocking_ban(clicks, bans, self.ban_hours)
        blocked = with_all_bans.filter(F.col("ban").isNotNull()).select("ban.*")
        ban_deltas = bans.withColumn("blocked_count", F.lit(0)).unionByName(
            blocked.withColumns({"issued": F.lit(0), "blocked_count": F.lit(1)})
        )
        self.bans.write(version, sum_by_key(*_BAN_COLUMNS)(ban_deltas))
        admitted = with_all_bans.filter(F.col("ban").isNull())
        self.counters.write(version, count_clicks(admitted, *COUNTER_KEYS))

    def _new_bans(self, version: int, clicks: DataFrame) -> list[DataFrame]:
        """Return the bans triggered by ``clicks``; the nth DataFrame holds each user's nth ban."""
        keys = list(COUNTER_KEYS)
        stored = self.counters.lookup(clicks.select(*keys), before=version)
        clicks_to_ban = F.greatest(
            self.threshold - F.coalesce("click_count", F.lit(0)), F.lit(1)
        )
        counters = (
            clicks.groupBy(*keys)
            .agg(F.count("*").alias("clicks"), F.min("received_at").alias("free_from"))
            .join(stored, keys, "left")
            .filter(F.col("clicks") >= clicks_to_ban)
            .select(*keys, clicks_to_ban.alias("short_of"), "free_from")
        )
        counters, metrics = materialize_with_metrics(counters, left=F.count("*"))
        if not metrics["left"]:
            return []
        candidate_clicks = cached(salted_join(clicks, counters.select(*keys), keys))
        bans = []
        while True:
            next_counters = self._advance(
                salted_join(candidate_clicks, counters.drop("ban"), keys)
            )
            counters, metrics = materialize_with_metrics(
                next_counters, left=F.count("*")
            )
            if not metrics["left"]:
                return bans
            bans.append(counters.select("ban.*").distinct())

    def _advance(self, clicks: DataFrame) -> DataFrame:
        """Find each user's next ``ban`` and return the counters that could trigger another."""
        next_clicks = top_per_group(
            clicks.filter(F.col("received_at") >= F.col("free_from")),
            COUNTER_KEYS,
            _ARRIVAL_ORDER,
            max(self.threshold, 1),
            "place",
        ).filter(F.col("place") <= F.col("short_of"))
        click = F.struct(*_ARRIVAL_ORDER, "ad_id")
        at_limit = F.col("place") == F.col("short_of")
        trigger = F.col("trigger")
        expiry = (
            F.unix_micros(trigger["received_at"])
            + self.ban_hours * HOUR * _MICROS_PER_SECOND
        )
        ban = F.struct(
            trigger["record_id"].alias("record_id"),
            "user_id",
            trigger["ad_id"].alias("ad_id"),
            trigger["received_at"].alias("banned_at"),
            F.timestamp_micros(expiry).alias("expires_at"),
        )
        return (
            next_clicks.withColumn(
                "trigger",
                F.min(F.when(at_limit, click)).over(Window.partitionBy("user_id")),
            )
            .groupBy(*COUNTER_KEYS, "short_of", "trigger")
            .agg(
                F.count_if(click <= trigger).alias("counted"),
                F.max(at_limit).alias("could_cross"),
            )
            .filter("could_cross")
            .select(
                *COUNTER_KEYS,
                F.greatest(F.col("short_of") - F.col("counted"), F.lit(1)).alias(
                    "short_of"
                ),
                ban["expires_at"].alias("free_from"),
                ban.alias("ban"),
            )
        )


def ad_expiring_bans_stream(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    threshold: int = BAN_THRESHOLD,
    ban_hours: int = 24,
    zone: str = "UTC",
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Apply expiring bans to the ad-click stream and record each ban with its blocked count."""
    return ExpiringBans(spark, store, zone, threshold, ban_hours).run_on(source, pace)
