"""Ingestion of the raw topic into click tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clickloom.defaults import MAX_OUT_OF_ORDER_MINUTES
from clickloom.functions.times import HOUR_MS, slot
from clickloom.streaming.ads.base import CLICK_SCHEMA, ClickJob
from clickloom.streaming.ads.ordered import OrderedClickJob
from clickloom.streaming.job import CATCH_UP, Pace

COPY_HORIZON_HOURS = 72

# Each block of _RECORDS_PER_FILE consecutive records shares a file. A small batch therefore writes
# one file per day partition, and a backlog at most _MAX_FILES_PER_DAY.
_RECORDS_PER_FILE = 1 << 20
_MAX_FILES_PER_DAY = 64


class ClickIngest(ClickJob):
    """Appends every click to a table partitioned by click date."""

    def __init__(
        self, spark: SparkSession, store: str | None = None, zone: str = "UTC"
    ):
        super().__init__(spark, store, zone)
        self.clicks = self.append_table("clicks", CLICK_SCHEMA, ["day"])

    def click_writers(self, clicks: DataFrame) -> dict[str, DataStreamWriter]:
        bucket = F.pmod(
            F.xxhash64(slot("record_id", _RECORDS_PER_FILE)), F.lit(_MAX_FILES_PER_DAY)
        )
        return {"clicks": self.clicks.writer(clicks, spread=bucket)}

    def result(self) -> DataFrame:
        return self.clicks.read()


def _deduplicate_clicks(clicks: DataFrame) -> DataFrame:
    # Unlike dropDuplicates, an aggregation keeps the earliest record and combines bursts of
    # duplicates before the shuffle. It re-emits a click for each later duplicate, but the min and
    # max batch times are equal only the first time.
    return (
        clicks.withColumn("batch_time", F.current_timestamp())
        .groupBy("expires_at", "click_time", "day", "area", "city", "user_id", "ad_id")
        .agg(
            F.min(F.struct("received_at", "record_id")).alias("first"),
            (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
        )
    )


class ClickDeduplication(OrderedClickJob):
    """Deduplicates clicks, keeping the first occurrence of each.

    A click that arrives more than ``horizon_hours`` after its event time goes to ``set_aside``. No
    duplicate is accepted after that, so the click's state is evicted ``disorder_minutes`` later. A
    record that reached the broker on time but is read after eviction can't be deduplicated, and
    goes to ``stragglers``.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: str | None = None,
        horizon_hours: int = COPY_HORIZON_HOURS,
        disorder_minutes: int = MAX_OUT_OF_ORDER_MINUTES,
    ):
        super().__init__(spark, store)
        self.horizon_hours = horizon_hours
        self.disorder_minutes = disorder_minutes
        self.clicks = self.table("clicks", CLICK_SCHEMA)
        self.set_aside = self.append_table("set_aside", CLICK_SCHEMA)

    def click_writers(self, clicks: DataFrame) -> dict[str, DataStreamWriter]:
        deadline = F.timestamp_millis(F.col("millis") + self.horizon_hours * HOUR_MS)
        on_time = F.col("received_at") <= deadline
        writer = self.with_expiring_state(
            clicks,
            on_time,
            deadline,
            self.disorder_minutes,
            _deduplicate_clicks,
            self._pass_on,
            others=self.set_aside,
        )
        if self.set_aside.has_own_query():
            return {
                "clicks": writer,
                "set_aside": self.set_aside.writer(clicks.filter(~on_time)),
            }
        return {"clicks": writer}

    def result(self) -> DataFrame:
        return self.clicks.read().drop("day")

    def _pass_on(self, version: int, updates: DataFrame) -> None:
        self.clicks.write(version, updates.filter("is_new").select("first.*", "*"))


def ad_clicks_ingest(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    zone: str = "UTC",
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Parse the raw ad-click stream into a typed table by day, storing each record exactly once."""
    return ClickIngest(spark, store, zone).run_on(source, pace)


def ad_clicks_dedup_stream(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    horizon_hours: int = COPY_HORIZON_HOURS,
    disorder_minutes: int = MAX_OUT_OF_ORDER_MINUTES,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Deduplicate the ad-click stream on click time, area, city, user and ad."""
    return ClickDeduplication(spark, store, horizon_hours, disorder_minutes).run_on(
        source, pace
    )
