"""Running click totals, kept in Spark state. Each micro-batch upserts the updated counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clickloom.defaults import MAX_OUT_OF_ORDER_MINUTES
from clickloom.functions.labels import city_total_key
from clickloom.functions.times import end_of_day
from clickloom.operators.ad_clicks import CITY_KEYS, count_clicks
from clickloom.operators.ranking import top_per_group
from clickloom.sources.stores import sum_by_key, keep_latest, replace_groups
from clickloom.streaming.ads.base import CLICK_SCHEMA, ClickJob
from clickloom.streaming.ads.ordered import OrderedClickJob
from clickloom.streaming.job import CATCH_UP, Pace, foreach_batch, write_changes
from clickloom.streaming.leaderboard import refresh_leaderboard

CITY_TOTAL_SCHEMA = "day date, area string, city string, ad_id string, click_count long"


class CityTotals(ClickJob):
    """Counts clicks per day, area, city and ad by event time, with no limit on lateness."""

    def __init__(
        self, spark: SparkSession, store: str | None = None, zone: str = "UTC"
    ):
        super().__init__(spark, store, zone)
        self.totals = self.table("totals", CITY_TOTAL_SCHEMA, keep_latest(*CITY_KEYS))

    def click_writers(self, clicks: DataFrame) -> dict[str, DataStreamWriter]:
        return {"totals": write_changes(count_clicks(clicks, *CITY_KEYS), self.totals)}

    def result(self) -> DataFrame:
        store_key = city_total_key().alias("store_key")
        return self.totals.read().select(*CITY_KEYS, store_key, "click_count")


class ClosedDayTotals(OrderedClickJob):
    """City totals with bounded state: each UTC day closes ``grace_hours`` after it ends.

    The cutoff uses arrival time. Clicks that arrive for a closed day go to ``late_clicks`` and do
    not update its totals. Clicks that reached the broker on time but are read more than
    ``disorder_minutes`` after the cutoff go to ``stragglers``. They do not update the stored totals
    either, but the result counts them as on time.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: str | None = None,
        grace_hours: int = 2,
        disorder_minutes: int = MAX_OUT_OF_ORDER_MINUTES,
    ):
        super().__init__(spark, store)
        self.grace_hours = grace_hours
        self.disorder_minutes = disorder_minutes
        self.totals = self.table("totals", CITY_TOTAL_SCHEMA, keep_latest(*CITY_KEYS))
        self.late_clicks = self.append_table("late_clicks", CLICK_SCHEMA)

    def click_writers(self, clicks: DataFrame) -> dict[str, DataStreamWriter]:
        closes_at = end_of_day("day", self.grace_hours)
        is_on_time = F.col("received_at") < closes_at
        totals_writer = self.with_expiring_state(
            clicks,
            is_on_time,
            closes_at,
            self.disorder_minutes,
            lambda df: count_clicks(df, "expires_at", *CITY_KEYS),
            self.totals.write,
            others=self.late_clicks,
        )
        if not self.late_clicks.has_own_query():
            return {"totals": totals_writer}
        return {
            "totals": totals_writer,
            "late_clicks": self.late_clicks.writer(clicks.filter(~is_on_time)),
        }

    def result(self) -> DataFrame:
        straggler_counts = count_clicks(self.stragglers.read(), *CITY_KEYS)
        late_counts = self.late_clicks.read().select(
            *CITY_KEYS, F.lit(1).alias("late_count")
        )
        counts = (
            self.totals.read()
            .union(straggler_counts)
            .unionByName(late_counts, allowMissingColumns=True)
        )
        return sum_by_key(*CITY_KEYS)(counts.fillna(0))


class SlidingTotals(ClickJob):
    """Counts clicks per ad in sliding windows of ``minutes`` that start every ``step_minutes``."""

    def __init__(
        self,
        spark: SparkSession,
        store: str | None = None,
        minutes: int = 60,
        step_minutes: int = 10,
    ):
        super().__init__(spark, store)
        self.period = F.window(
            "click_time", f"{minutes} minutes", f"{step_minutes} minutes"
        )
        self.totals = self.table(
            "totals",
            "window_start timestamp, window_end timestamp, ad_id string, click_count long",
            keep_latest("window_start", "ad_id"),
        )

    def click_writers(self, clicks: DataFrame) -> dict[str, DataStreamWriter]:
        counts = count_clicks(clicks, self.period, "ad_id").withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )
        return {"totals": write_changes(counts, self.totals)}

    def result(self) -> DataFrame:
        return self.totals.read()


class AreaLeaderboard(ClickJob):
    """The top ``limit`` ads by clicks per day and area, with ties in lexicographic ad ID order."""

    def __init__(
        self,
        spark: SparkSession,
        store: str | None = None,
        zone: str = "UTC",
        limit: int = 3,
    ):
        super().__init__(spark, store, zone)
        self.limit = limit
        self.board = self.table(
            "leaderboard",
            "day date, area string, ad_id string, ad_rank int, click_count long",
            replace_groups("day", "area"),
        )

    def click_writers(self, clicks: DataFrame) -> dict[str, DataStreamWriter]:
        counts = count_clicks(clicks, "day", "area", "ad_id")
        return {"leaderboard": foreach_batch(counts, self._refresh)}

    def result(self) -> DataFrame:
        return self.board.read()

    def _refresh(self, version: int, updated_counts: DataFrame) -> None:
        refresh_leaderboard(
            self.board, version, updated_counts, ["day", "area"], "ad_id", self._leaders
        )

    def _leaders(self, counts: DataFrame) -> DataFrame:
        order_by = [F.desc("click_count"), "ad_id"]
        return top_per_group(counts, ["day", "area"], order_by, self.limit, "ad_rank")


def ad_daily_city_totals(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    zone: str = "UTC",
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain running ad-click totals per day, area, city and ad in a serving table."""
    return CityTotals(spark, store, zone).run_on(source, pace)


def ad_totals_closed_days_stream(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    grace_hours: int = 2,
    disorder_minutes: int = MAX_OUT_OF_ORDER_MINUTES,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain daily ad totals with bounded state by closing each day after a grace period."""
    return ClosedDayTotals(spark, store, grace_hours, disorder_minutes).run_on(
        source, pace
    )


def ad_last_hour_stream(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    minutes: int = 60,
    step_minutes: int = 10,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain sliding-window click counts per ad for a live trend chart."""
    return SlidingTotals(spark, store, minutes, step_minutes).run_on(source, pace)


def top_ads_by_area_stream(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    zone: str = "UTC",
    limit: int = 3,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain a live leaderboard of each area's most clicked ads per day."""
    return AreaLeaderboard(spark, store, zone, limit).run_on(source, pace)
