"""Sessionization of each user's ad clicks into continuous runs."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clickloom.functions.times import MINUTE, SECOND_MS, to_local_date, slot
from clickloom.operators.ordered import sessionize
from clickloom.sources.stores import sum_by_key
from clickloom.streaming.ads.base import ClickJob
from clickloom.streaming.job import CATCH_UP, Pace, foreach_batch
from clickloom.workspace import cached

_RUN_KEYS = ["user_id", "first", "last"]


class ClickRuns(ClickJob):
    """Maintains every run with its click count per ad. A gap over ``gap_seconds`` ends a run.

    Spark's session windows emit a session only once a watermark has closed it. This job accepts
    arbitrarily late clicks, which may extend or merge existing runs. Each batch therefore reads the
    runs near its clicks, retracts those that change, and writes their replacements.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: str | None = None,
        gap_seconds: int = 5 * MINUTE,
        min_clicks: int = 20,
    ):
        super().__init__(spark, store)
        self.gap = gap_seconds * SECOND_MS
        self.min_clicks = min_clicks
        self.runs = self.table(
            "runs",
            "last_day date, user_id string, first long, last long, ad_id string, clicks long",
            sum_by_key("last_day", *_RUN_KEYS, "ad_id"),
            partition_by=["last_day"],
            index=["user_id"],
        )

    def click_writers(self, clicks: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "runs": foreach_batch(
                clicks.select("user_id", "ad_id", "millis"), self._extend
            )
        }

    def result(self) -> DataFrame:
        """Return the runs with at least ``min_clicks`` clicks, including those still open."""
        return (
            self.runs.read()
            .groupBy(
                "user_id",
                F.timestamp_millis("first").alias("first_click_at"),
                F.timestamp_millis("last").alias("last_click_at"),
            )
            .agg(F.sum("clicks").alias("click_count"), F.count("*").alias("ad_count"))
            .filter(F.col("click_count") >= self.min_clicks)
        )

    def _extend(self, version: int, clicks: DataFrame) -> None:
        slot_window = Window.partitionBy("user_id", "slot")
        batch_runs = cached(
            clicks.groupBy("user_id", slot("millis", self.gap).alias("slot"), "ad_id")
            .agg(
                F.min("millis").alias("first"),
                F.max("millis").alias("last"),
                F.count("*").alias("clicks"),
            )
            .withColumns(
                {
                    "first": F.min("first").over(slot_window),
                    "last": F.max("last").over(slot_window),
                }
            )
            .drop("slot")
        )
        stored_runs = self._runs_near(version, batch_runs)
        partial_runs = batch_runs.unionByName(stored_runs)

        run_window = Window.partitionBy("user_id", "run")
        intervals = partial_runs.select(*_RUN_KEYS).distinct()
        run_bounds = sessionize(
            intervals, ["user_id"], "first", "last", self.gap, "run"
        ).select(
            *_RUN_KEYS,
            F.min("first").over(run_window).alias("run_first"),
            F.max("last").over(run_window).alias("run_last"),
        )
        merged = partial_runs.join(run_bounds, _RUN_KEYS).withColumns(
            {"first": F.col("run_first"), "last": F.col("run_last")}
        )
        retractions = stored_runs.withColumn("clicks", -F.col("clicks"))
        deltas = sum_by_key(*_RUN_KEYS, "ad_id")(
            merged.select(*partial_runs.columns).unionByName(retractions)
        )
        self.runs.write(
            version,
            deltas.withColumn("last_day", to_local_date(F.timestamp_millis("last"))),
        )

    def _runs_near(self, version: int, batch_runs: DataFrame) -> DataFrame:
        """Return the stored runs of the batch's users within one gap of the batch's time ranges.

        Ranges are computed per year; otherwise a single click dated 1970 would match every run.
        """
        year = F.year(to_local_date(F.timestamp_millis("first")))
        time_ranges = (
            batch_runs.groupBy(year).agg(F.min("first"), F.max("last")).collect()
        )
        range_filters = (
            (
                F.col("last_day")
                >= to_local_date(F.timestamp_millis(F.lit(start_ms - self.gap)))
            )
            & (F.col("last") >= start_ms - self.gap)
            & (F.col("first") <= end_ms + self.gap)
            for _, start_ms, end_ms in time_ranges
        )
        stored_runs = self.runs.lookup(batch_runs.select("user_id"), before=version)
        return stored_runs.filter(reduce(or_, range_filters, F.lit(False))).drop(
            "last_day"
        )


def ad_click_runs_stream(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    gap_seconds: int = 5 * MINUTE,
    min_clicks: int = 20,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Detect long continuous runs of clicks by one user, across all ads, in real time."""
    return ClickRuns(spark, store, gap_seconds, min_clicks).run_on(source, pace)
