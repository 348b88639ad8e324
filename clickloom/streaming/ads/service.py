"""A service that runs the click guard, watch list and city totals jobs together."""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickloom.defaults import BAN_THRESHOLD, BATCH_SECONDS, HEAVY_CLICKER_THRESHOLD
from clickloom.functions.labels import city_total_key, counter_key
from clickloom.sources.files import AtomicTextFile
from clickloom.sources.keyvalue import (
    ConnectionFactory,
    hash_entries,
    publish,
    make_redis_factory,
    set_entries,
    set_members,
)
from clickloom.sources.schemas import BLACKLIST, CLICK_LOG
from clickloom.sources.stores import Transform, VersionedTable
from clickloom.sources.tables import stream_table
from clickloom.sources.topic import TOPIC_PREFIX
from clickloom.streaming.ads.base import opening_table
from clickloom.streaming.ads.guard import ClickGuard, filter_active_bans
from clickloom.streaming.ads.totals import CityTotals
from clickloom.streaming.ads.watch import HeavyClickerWatch
from clickloom.streaming.job import CATCH_UP, Pace, await_queries, start_queries
from clickloom.workspace import new_scratch_path

# Keys that the ad servers and dashboards use to look up the results.
BLACKLIST_KEY = "blacklist"
WATCH_LIST_KEY = "heavy_clickers"
COUNTERS_KEY = "date:user:ad:clickcount"
CITY_TOTALS_KEY = "date:area:city:ads"


def _get_newly_listed_users(watch_list: DataFrame) -> DataFrame:
    return watch_list.filter("newly_listed").select("user_id")


class AdService:
    """Runs three jobs concurrently. Each has its own offsets, so each sees every record.

    The watch list has a lower threshold than the guard and is published separately from the
    blacklist, so blocking doesn't depend on which job is ahead. With ``ban_watched``, watched users
    are also blacklisted, and the guard blocks them starting with its next batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: str | None = None,
        zone: str = "UTC",
        ban_threshold: int = BAN_THRESHOLD,
        watch_threshold: int = HEAVY_CLICKER_THRESHOLD,
        tick_seconds: int = BATCH_SECONDS,
        ban_watched: bool = False,
    ):
        self.spark = spark
        self.ban_watched = ban_watched
        store = store or new_scratch_path(spark, type(self).__name__)
        self.guard = ClickGuard(
            spark, f"{store}/guard", zone, ban_threshold, tick_seconds
        )
        self.watch = HeavyClickerWatch(spark, f"{store}/watch", zone, watch_threshold)
        self.totals = CityTotals(spark, f"{store}/totals", zone)
        # The guard stores the rejected records for all three jobs.
        self.watch.keeps_rejects = self.totals.keeps_rejects = False

    def open_from(self, source: str) -> None:
        """Seed a new store with the blacklist and counters of ``source``."""
        self.guard.open_from(source)
        self.watch.open_from(source)
        if self.ban_watched:
            load_bans = partial(opening_table, self.spark, source, BLACKLIST)
            self.guard.heed(
                lambda: load_bans().union(_get_newly_listed_users(self.watch.result()))
            )

    def publish_to(self, connect: ConnectionFactory) -> None:
        """Publish the current state to a key-value store, followed by each batch's changes.

        That store's blacklist becomes the source of truth: bans and unbans made there apply from
        the guard's next batch. A restart therefore restores the list only if the store has lost it.
        """
        load_bans = partial(set_members, self.spark, connect, BLACKLIST_KEY, "user_id")
        entries = self.entries()
        marker = AtomicTextFile(self.spark, f"{self.guard.store}/published")
        if marker.read() and not load_bans().isEmpty():
            entries = entries.filter(F.col("key") != BLACKLIST_KEY)
        publish(entries, connect)
        marker.replace(BLACKLIST_KEY)
        self.guard.heed(load_bans, has_own_bans=True)
        for table, to_entries in self._published():
            table.subscribe(
                lambda df, to_entries=to_entries: publish(to_entries(df), connect)
            )

    def start(self, records: DataFrame, pace: Pace = CATCH_UP) -> list[StreamingQuery]:
        """Start all three jobs in the background."""
        jobs = (self.guard, self.watch, self.totals)
        return start_queries(
            writer for job in jobs for writer in job.ready_writers(records, pace)
        )

    def entries(self) -> DataFrame:
        """Return all entries that the service publishes, as ``(key, field, value)``."""
        table_entries = (
            to_entries(table.read()) for table, to_entries in self._published()
        )
        initial = self.guard.untouched_counters()
        initial_entries = hash_entries(
            initial, COUNTERS_KEY, F.col("counter_key"), "click_count"
        )
        entries = reduce(DataFrame.unionByName, table_entries, initial_entries)
        return entries.distinct() if self.ban_watched else entries

    def _published(self) -> list[tuple[VersionedTable, Transform]]:
        to_set = partial(set_entries, member="user_id")
        to_hash = partial(hash_entries, value="click_count")
        watch_bans = (
            self.watch.blacklist,
            lambda df: to_set(_get_newly_listed_users(df), BLACKLIST_KEY),
        )
        return [
            (
                self.guard.blacklist,
                lambda df: to_set(filter_active_bans(df), BLACKLIST_KEY),
            ),
            (self.watch.blacklist, partial(to_set, key=WATCH_LIST_KEY)),
            (
                self.guard.counters,
                partial(to_hash, key=COUNTERS_KEY, field=counter_key()),
            ),
            (
                self.totals.totals,
                partial(to_hash, key=CITY_TOTALS_KEY, field=city_total_key()),
            ),
            *([watch_bans] if self.ban_watched else []),
        ]


def ad_live_topic_service(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    opening: str | None = None,
    redis_url: str | None = None,
    ban_threshold: int = BAN_THRESHOLD,
    watch_threshold: int = HEAVY_CLICKER_THRESHOLD,
    ban_watched: bool = False,
    zone: str = "UTC",
    until_caught_up: bool = False,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Run the guard, watch list and city totals jobs concurrently, publishing every batch.

    A topic is consumed until the service is stopped, unless ``until_caught_up`` is set. Results go
    to the key-value store at ``redis_url``. With ``ban_watched``, both detectors feed one
    blacklist. Returns the published entries; set members have a null ``value``.
    """
    if source.startswith(TOPIC_PREFIX):
        pace = replace(pace, follow=not until_caught_up)
    thresholds = (ban_threshold, watch_threshold)
    service = AdService(
        spark, store, zone, *thresholds, pace.interval_seconds, ban_watched
    )
    service.open_from(opening or source)
    if redis_url:
        service.publish_to(make_redis_factory(redis_url))
    pace = service.guard.paced_for(source, pace)
    await_queries(
        service.start(stream_table(spark, source, CLICK_LOG, pace.max_files), pace)
    )
    return service.entries()
