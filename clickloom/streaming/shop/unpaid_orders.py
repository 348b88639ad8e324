"""Alerts for orders that remain unpaid after a timeout."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clickloom.functions.times import MINUTE_MS, SECOND_MS, slot, from_epoch_seconds
from clickloom.operators.actions import get_basket_events, with_event_time
from clickloom.sources.schemas import ACTIONS
from clickloom.sources.stores import keep_latest
from clickloom.sources.tables import stream_table
from clickloom.streaming.follow_up import FollowUpMatcher
from clickloom.streaming.job import CATCH_UP, Pace, StreamJob, foreach_batch
from clickloom.workspace import cached

_ORDER_COLUMNS = ("user_id", "basket", "millis")


class UnpaidOrderAlerts(StreamJob):
    """Alerts on orders with no payment for the same user and basket within ``minutes``.

    The timeout is measured against the latest event time seen across all action types. If an
    on-time payment arrives late, the alert stays in ``alerts`` but is marked ``withdrawn``.
    """

    def __init__(
        self, spark: SparkSession, store: str | None = None, minutes: int = 30
    ):
        super().__init__(spark, store)
        self._patience = minutes * MINUTE_MS
        self._matcher = FollowUpMatcher(
            self, {"user_id": "long", "basket": "string"}, {}, self._patience
        )
        self._clock = self.table("clock", "overdue_before long", keep_latest())
        self.alerts = self.table(
            "alerts",
            "user_id long, basket string, millis long, withdrawn boolean",
            keep_latest(*_ORDER_COLUMNS),
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "alerts": foreach_batch(
                stream.drop("session_id", "search_keyword"), self._check
            )
        }

    def result(self) -> DataFrame:
        ordered_at = from_epoch_seconds(slot("millis", SECOND_MS)).alias("ordered_at")
        return (
            self.alerts.read()
            .filter(~F.col("withdrawn"))
            .select("user_id", "basket", ordered_at)
        )

    def _check(self, version: int, actions: DataFrame) -> None:
        prev_cutoff, cutoff = self._advance_clock(version, actions)
        events = cached(
            get_basket_events(actions)
            .withColumns({"millis": F.col("second") * SECOND_MS, "count": F.lit(1)})
            .drop("second")
        )
        orders = events.filter(~F.col("is_payment")).drop("is_payment")
        match_results = self._matcher.match(
            version, orders, events.filter("is_payment")
        )

        is_new = F.col("is_new")
        is_paid = F.col("followed")
        order_ms = F.col("millis")
        overdue = match_results.filter(is_new & ~is_paid & (order_ms < cutoff)).select(
            *_ORDER_COLUMNS
        )
        if prev_cutoff is not None:
            newly_overdue = self._matcher.waiting_between(prev_cutoff, cutoff - 1)
            overdue = overdue.unionByName(
                newly_overdue.select(*_ORDER_COLUMNS)
            ).distinct()
        withdrawn = match_results.filter(
            ~is_new & is_paid & (order_ms < prev_cutoff)
        ).select(*_ORDER_COLUMNS)
        self.alerts.write(
            version,
            overdue.withColumn("withdrawn", F.lit(False)).unionByName(
                withdrawn.withColumn("withdrawn", F.lit(True))
            ),
        )

    def _advance_clock(
        self, version: int, actions: DataFrame
    ) -> tuple[int | None, int | None]:
        """Advance the cutoff before which unpaid orders are overdue; return (previous, new)."""
        prev_cutoff = (
            self._clock.read(before=version).agg(F.max("overdue_before")).first()[0]
        )
        cutoff = F.greatest(
            F.max("second") * SECOND_MS - self._patience,
            F.lit(prev_cutoff).cast("long"),
        )
        cutoff_df = self._clock.write(
            version, with_event_time(actions).agg(cutoff.alias("overdue_before"))
        )
        return prev_cutoff, cutoff_df.first()[0]


def unpaid_order_alerts_stream(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    minutes: int = 30,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Raise an alert for every order that is still unpaid after ``minutes``."""
    actions = stream_table(spark, source, ACTIONS, pace.max_files)
    return UnpaidOrderAlerts(spark, store, minutes).run(actions, pace)
