"""Click counters stored as increments per arrival hour, and their compaction.

Increments allow the counters to be read as of any recent hour. Older data doesn't need hourly
granularity and is compacted into a snapshot.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clickloom.functions.times import hour_label
from clickloom.operators.ad_clicks import COUNTER_KEYS, count_clicks
from clickloom.sources.stores import sum_by_key
from clickloom.streaming.ads.base import ClickJob
from clickloom.streaming.job import CATCH_UP, Pace, foreach_batch

SNAPSHOT = "snapshot"

_KEYS = ("segment", *COUNTER_KEYS)


class CounterIncrements(ClickJob):
    """Counts clicks per day, user, ad and ``segment`` (a UTC arrival hour or the snapshot)."""

    def __init__(
        self, spark: SparkSession, store: str | None = None, zone: str = "UTC"
    ):
        super().__init__(spark, store, zone)
        self.increments = self.table(
            "increments",
            "segment string, day date, user_id string, ad_id string, click_count long",
            sum_by_key(*_KEYS),
            partition_by=["day"],
        )

    def click_writers(self, clicks: DataFrame) -> dict[str, DataStreamWriter]:
        hourly_clicks = clicks.select(
            hour_label("received_at").alias("segment"), *COUNTER_KEYS
        )
        return {"increments": foreach_batch(hourly_clicks, self._add)}

    def result(self) -> DataFrame:
        return self.increments.read()

    def counters(self) -> DataFrame:
        """Return the counters summed over all segments."""
        return sum_by_key(*COUNTER_KEYS)(self.increments.read().drop("segment"))

    def fold_before(self, cutoff: str) -> None:
        """Compact the hours that ended by ``cutoff`` (UTC) into the snapshot, preserving totals.

        The compacted table replaces all increments atomically.
        """
        cutoff_hour = f"{datetime.fromisoformat(cutoff):%Y-%m-%d %H}"
        segment = F.when(F.col("segment") < cutoff_hour, SNAPSHOT).otherwise(
            F.col("segment")
        )
        self.increments.compact(
            lambda df: sum_by_key(*_KEYS)(df.withColumn("segment", segment))
        )

    def _add(self, version: int, clicks: DataFrame) -> None:
        self.increments.write(version, count_clicks(clicks, *_KEYS))


def ad_user_daily_counts(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    zone: str = "UTC",
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain running click counts per day, user and ad, including clicks by banned users."""
    job = CounterIncrements(spark, store, zone)
    job.run_on(source, pace)
    return job.counters()


def ad_store_compaction(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    before: str = "2019-04-07 00:00",
) -> DataFrame:
    """Update the hourly increments from the click log, then compact old hours into the snapshot.

    Run it only while no stream is writing to the store. Compaction is idempotent.
    """
    job = CounterIncrements(spark, store)
    job.run_on(source)
    job.fold_before(before)
    return job.result()
