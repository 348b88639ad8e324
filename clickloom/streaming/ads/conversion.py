"""Streaming click-to-order conversion rates for ads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clickloom.functions.times import MINUTE_MS, to_local_date
from clickloom.operators.actions import get_order_events
from clickloom.operators.ad_clicks import parse_clicks
from clickloom.sources.schemas import ACTIONS, CLICK_LOG
from clickloom.sources.stores import sum_by_key
from clickloom.sources.tables import stream_table
from clickloom.streaming.follow_up import FollowUpMatcher
from clickloom.streaming.job import CATCH_UP, Pace, StreamJob, foreach_batch
from clickloom.workspace import cached


def union_clicks_and_orders(
    click_log_df: DataFrame, actions_df: DataFrame
) -> DataFrame:
    """Union clicks and orders as ``(user_id, millis, ad_id)``. Orders have a null ``ad_id``."""
    clicks_df = parse_clicks(click_log_df).select("user_id", "millis", "ad_id")
    return clicks_df.unionByName(get_order_events(actions_df), allowMissingColumns=True)


class ClickConversion(StreamJob):
    """Count clicks followed by an order from the same user within ``minutes``.

    Events may arrive out of order. One order can convert several clicks, but each click converts
    at most once.
    """

    def __init__(
        self, spark: SparkSession, store: str | None = None, minutes: int = 30
    ):
        super().__init__(spark, store)
        self._matcher = FollowUpMatcher(
            self, {"user_id": "string"}, {"ad_id": "string"}, minutes * MINUTE_MS
        )
        self.totals = self.table(
            "totals",
            "day date, ad_id string, click_count long, converted_count long",
            sum_by_key("day", "ad_id"),
        )

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        return {"conversion": foreach_batch(stream_df, self._convert)}

    def result(self) -> DataFrame:
        conversion_rate = F.col("converted_count") / F.col("click_count")
        return self.totals.read().withColumn("conversion_rate", conversion_rate)

    def _convert(self, version: int, events_df: DataFrame) -> None:
        events_df = cached(events_df.groupBy(*events_df.columns).count())
        is_click = F.col("ad_id").isNotNull()
        match_results_df = self._matcher.match(
            version, events_df.filter(is_click), events_df.filter(~is_click)
        )
        increments_df = match_results_df.groupBy(
            to_local_date(F.timestamp_millis("millis")).alias("day"), "ad_id"
        ).agg(
            F.sum(F.col("count") * F.col("is_new").cast("int")).alias("click_count"),
            F.sum(F.col("count") * F.col("followed").cast("int")).alias(
                "converted_count"
            ),
        )
        self.totals.write(version, increments_df)


def ad_click_conversion_stream(
    spark: SparkSession,
    source: str,
    *,
    orders: str | None = None,
    store: str | None = None,
    minutes: int = 30,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Match the ad-click and order streams to compute each ad's daily conversion rate.

    Actions are read from the ``orders`` source if given, otherwise from ``source``.
    """
    events_df = union_clicks_and_orders(
        stream_table(spark, source, CLICK_LOG, pace.max_files),
        stream_table(spark, orders or source, ACTIONS, pace.max_files),
    )
    return ClickConversion(spark, store, minutes).run(events_df, pace)
