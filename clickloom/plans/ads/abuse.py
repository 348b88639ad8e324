"""Detect click fraud that the daily ban rule misses, and tune the ban threshold."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickloom.defaults import BAN_THRESHOLD, GUEST_USER
from clickloom.functions.actions import is_payment
from clickloom.functions.times import DAY_MS, HOUR_MS, SECOND_MS, to_local_date, slot
from clickloom.operators.ad_clicks import (
    COUNTER_KEYS,
    count_clicks,
    with_blacklist_flag,
)
from clickloom.operators.coincidences import find_cooccurring_pairs
from clickloom.operators.components import connected_components
from clickloom.operators.joins import salted_join
from clickloom.operators.ordered import (
    salt,
    with_group_aggregate,
    with_lead_lag,
    with_running_aggregate,
)
from clickloom.plans.ads.log import read_clicks
from clickloom.sources.schemas import ACTIONS, BLACKLIST, CLICK_LOG
from clickloom.sources.tables import read_table
from clickloom.workspace import materialize

# Placeholder values that the log uses for an unknown area.
_MISSING_AREA_VALUES = ("", "null")

_RECORDS_PER_CHUNK = 1 << 16


def ad_rolling_click_peaks(
    spark: SparkSession, source: str, *, threshold: int = BAN_THRESHOLD
) -> DataFrame:
    """Find user-ad pairs with at least ``threshold`` clicks in any rolling 24-hour window.

    Hourly counts give an upper bound that prunes nearly all pairs. For the remaining candidates,
    each click increments a running count at its event time and decrements it 24 hours later.
    """
    keys = ["user_id", "ad_id"]
    clicks = read_clicks(spark, source).withColumn("hour", slot("millis", HOUR_MS))
    window = Window.partitionBy(*keys)
    candidates = materialize(
        count_clicks(clicks, *keys, "day", "hour")
        .withColumn(
            "near",
            F.sum("click_count").over(window.orderBy("hour").rangeBetween(-24, 0)),
        )
        .withColumn(
            "daily", F.sum("click_count").over(window.orderBy("day").rangeBetween(0, 0))
        )
        .withColumns(
            {
                "bound": F.max("near").over(window),
                "peak_daily": F.max("daily").over(window),
            }
        )
        .filter(F.col("bound") >= threshold)
        .select(*keys, "hour", "peak_daily")
    )
    increment = F.struct("millis", F.lit(1).alias("change"))
    decrement = F.struct(
        (F.col("millis") + DAY_MS).alias("millis"), F.lit(-1).alias("change")
    )
    deltas = (
        salted_join(
            clicks.select(*keys, "hour", "millis", "record_id"),
            candidates,
            [*keys, "hour"],
        )
        .select(*keys, "peak_daily", F.inline(F.array(increment, decrement)))
        .groupBy(*keys, "peak_daily", "millis")
        .agg(F.sum("change").alias("change"))
    )
    rolling_counts = with_running_aggregate(
        deltas,
        keys,
        ["millis"],
        slot("millis", HOUR_MS),
        before=(F.sum, F.col("change")),
    ).withColumn("level", F.coalesce("before", F.lit(0)) + F.col("change"))
    return (
        rolling_counts.filter(F.col("level") >= threshold)
        .groupBy(*keys, "peak_daily")
        .agg(F.min(F.struct(-F.col("level"), "millis", "level")).alias("peak"))
        .select(
            *keys,
            F.col("peak.level").alias("peak_24h"),
            F.timestamp_millis("peak.millis").alias("peak_end"),
            "peak_daily",
            (F.col("peak_daily") < threshold).alias("missed_by_daily_rule"),
        )
    )


def blacklist_threshold_sweep(
    spark: SparkSession,
    source: str,
    *,
    thresholds: Sequence[int] = (10, 20, 51, 100, 200, 500)
) -> DataFrame:
    """Count the users, clicks and paying users that each ban threshold would affect."""
    payments = read_table(spark, source, ACTIONS).filter(is_payment())
    paying_users = payments.select(F.col("user_id").cast("string")).distinct()
    user_stats = (
        count_clicks(read_clicks(spark, source), *COUNTER_KEYS)
        .groupBy("user_id")
        .agg(F.max("click_count").alias("peak"), F.sum("click_count").alias("clicks"))
    )

    def build_threshold_metrics(threshold: int) -> Column:
        is_banned = F.col("peak") >= threshold
        return F.struct(
            F.lit(threshold).alias("threshold"),
            F.count_if(is_banned).alias("user_count"),
            F.coalesce(F.sum(F.when(is_banned, F.col("clicks"))), F.lit(0)).alias(
                "click_count"
            ),
            F.count_if(is_banned & F.col("pays")).alias("paying_users"),
        )

    metrics = F.array(*map(build_threshold_metrics, sorted(set(thresholds)))).alias(
        "outcomes"
    )
    return (
        with_blacklist_flag(user_stats, paying_users, "pays")
        .agg(metrics)
        .select(F.inline("outcomes"))
    )


def detect_ad_area_hopping(
    spark: SparkSession, source: str, *, within_seconds: int = 60, min_jumps: int = 3
) -> DataFrame:
    """Flag accounts whose consecutive ad clicks indicate impossible travel between areas."""
    clicks = read_clicks(spark, source).filter(
        ~F.col("area").isin(*_MISSING_AREA_VALUES)
    )
    # Clicks can't be deduplicated here, since clicks from other areas may fall between duplicates.
    # The finer chunk key distributes them by record id instead.
    with_previous = with_lead_lag(
        clicks.select("user_id", "millis", "record_id", "area"),
        ["user_id"],
        ["millis", "record_id"],
        [
            F.struct("millis", slot("record_id", _RECORDS_PER_CHUNK)),
            slot("millis", HOUR_MS),
        ],
        last_area=("area", -1),
        last_millis=("millis", -1),
    )
    is_within_interval = (
        F.col("millis") - F.col("last_millis") <= within_seconds * SECOND_MS
    )
    flagged_users = (
        with_previous.groupBy("user_id")
        .agg(
            F.count_if(
                is_within_interval & (F.col("area") != F.col("last_area"))
            ).alias("jump_count"),
            F.count("*").alias("click_count"),
            F.count_distinct("area").alias("area_count"),
        )
        .filter(F.col("jump_count") >= min_jumps)
    )
    return with_blacklist_flag(
        flagged_users, read_table(spark, source, BLACKLIST), "already_listed"
    )


def detect_ad_click_spikes(
    spark: SparkSession,
    source: str,
    *,
    factor: int = 3,
    min_clicks: int = 20,
    days: int = 7
) -> DataFrame:
    """Detect spikes in each ad's daily clicks and report the top user's share of those clicks.

    The baseline is the mean over the preceding ``days``. Days whose baseline window would reach
    back to the log's incomplete first day are excluded.
    """
    first_day = (
        read_table(spark, source, CLICK_LOG)
        .agg(to_local_date(F.min("received_at")))
        .scalar()
    )
    baseline_window = (
        Window.partitionBy("ad_id").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    )
    click_count = F.col("click_count")
    return (
        count_clicks(read_clicks(spark, source), *COUNTER_KEYS)
        .groupBy("day", "ad_id")
        .agg(
            F.sum(click_count).alias("click_count"),
            F.max(click_count).alias("top_user"),
        )
        .withColumn(
            "earlier", F.coalesce(F.sum(click_count).over(baseline_window), F.lit(0))
        )
        .filter(
            (click_count >= min_clicks)
            & (click_count * days > F.col("earlier") * factor)
        )
        .filter(F.datediff("day", first_day) > days)
        .select(
            "day",
            "ad_id",
            "click_count",
            (F.col("earlier") / days).alias("baseline"),
            (F.col("top_user") / click_count).alias("top_user_share"),
        )
    )


def detect_ad_click_rings(
    spark: SparkSession, source: str, *, min_ads: int = 3, guest_user: str = GUEST_USER
) -> DataFrame:
    """Detect fraud rings of accounts that click the same ads in the same seconds.

    Two users share an edge if their clicks co-occur on at least ``min_ads`` distinct ads. A ring is
    a connected component of that graph, identified by its smallest user id.
    """
    clicks = read_clicks(spark, source).filter(F.col("user_id") != guest_user)
    events = clicks.select(
        F.col("user_id").alias("item"),
        F.col("ad_id").alias("topic"),
        slot("millis", SECOND_MS).alias("moment"),
    )
    edges = materialize(find_cooccurring_pairs(events.distinct(), min_ads))
    endpoints = edges.select(F.explode(F.array("item_a", "item_b")).alias("user_id"))
    ring_members = with_group_aggregate(
        connected_components(edges, "item_a", "item_b").toDF("user_id", "ring_id"),
        ["ring_id"],
        salt("user_id"),
        ring_size=(F.sum, F.lit(1)),
    )
    return (
        endpoints.groupBy("user_id")
        .agg(F.count("*").alias("link_count"))
        .join(ring_members, "user_id")
    )
