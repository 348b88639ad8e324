"""Heavy-clicker detection that reports users without blocking their clicks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clickloom.defaults import MAX_OUT_OF_ORDER_MINUTES, HEAVY_CLICKER_THRESHOLD
from clickloom.functions.times import end_of_day
from clickloom.operators.ad_clicks import COUNTER_KEYS, count_clicks, heavy_clickers
from clickloom.sources.schemas import BLACKLIST
from clickloom.streaming.ads.base import CLICK_SCHEMA, opening_table
from clickloom.streaming.ads.ordered import OrderedClickJob
from clickloom.streaming.job import CATCH_UP, Pace, foreach_batch


class HeavyClickerWatch(OrderedClickJob):
    """Adds a user to the blacklist, once, when their daily clicks on one ad reach the threshold.

    Filtering out blacklisted users' clicks would not change the blacklist, so the job needs no
    feedback loop and keeps its running counts in Spark state. State never expires unless
    ``keep_hours`` limits how long after the end of its UTC day a count can be updated. Later
    clicks go to ``late_clicks``, or to ``stragglers`` if they arrived on time but were read late.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: str | None = None,
        zone: str = "UTC",
        threshold: int = HEAVY_CLICKER_THRESHOLD,
        keep_hours: int | None = None,
        disorder_minutes: int = MAX_OUT_OF_ORDER_MINUTES,
    ):
        super().__init__(spark, store, zone)
        self.threshold = threshold
        self.keep_hours = keep_hours
        self.disorder_minutes = disorder_minutes
        self.blacklist = self.table("blacklist", "user_id string, newly_listed boolean")
        self.late_clicks = self.append_table("late_clicks", CLICK_SCHEMA)

    def paced_for(self, source: str, pace: Pace) -> Pace:
        # Without state expiry, the counts do not depend on processing order.
        return pace if self.keep_hours is None else super().paced_for(source, pace)

    def open_from(self, source: str) -> "HeavyClickerWatch":
        """Seed a new store with the blacklist from ``source``."""
        initial_blacklist = opening_table(self.spark, source, BLACKLIST)
        self.blacklist.seed(initial_blacklist.withColumn("newly_listed", F.lit(False)))
        return self

    def click_writers(self, clicks: DataFrame) -> dict[str, DataStreamWriter]:
        if self.keep_hours is None:
            return {
                "watch": foreach_batch(
                    count_clicks(clicks, *COUNTER_KEYS), self._list_users
                )
            }
        expires_at = end_of_day("day", self.keep_hours)
        is_on_time = F.col("received_at") < expires_at
        blacklist_writer = self.with_expiring_state(
            clicks,
            is_on_time,
            expires_at,
            self.disorder_minutes,
            lambda df: count_clicks(df, "expires_at", *COUNTER_KEYS),
            self._list_users,
        )
        return {
            "watch": blacklist_writer,
            "late_clicks": self.late_clicks.writer(clicks.filter(~is_on_time)),
        }

    def result(self) -> DataFrame:
        return self.blacklist.read()

    def _list_users(self, version: int, updated_counts: DataFrame) -> None:
        blacklisted = self.blacklist.read(before=version)
        new_users = heavy_clickers(updated_counts, self.threshold).join(
            blacklisted, "user_id", "left_anti"
        )
        self.blacklist.write(version, new_users.withColumn("newly_listed", F.lit(True)))


def ad_heavy_clicker_blacklist(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    opening: str | None = None,
    threshold: int = HEAVY_CLICKER_THRESHOLD,
    zone: str = "UTC",
    keep_hours: int | None = None,
    disorder_minutes: int = MAX_OUT_OF_ORDER_MINUTES,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Publish a blacklist of users whose daily clicks on a single ad reach ``threshold``.

    A new store is seeded with the blacklist from ``opening``, which defaults to ``source``.
    ``keep_hours`` bounds the job's state; later clicks are stored separately and not counted.
    """
    job = HeavyClickerWatch(spark, store, zone, threshold, keep_hours, disorder_minutes)
    return job.open_from(opening or source).run_on(source, pace)
