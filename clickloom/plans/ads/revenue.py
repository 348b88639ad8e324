"""Ad-click billing and order attribution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.defaults import BAN_THRESHOLD
from clickloom.functions.times import HOUR_MS
from clickloom.operators.actions import get_order_events
from clickloom.operators.ad_clicks import (
    COUNTER_KEYS,
    find_banned_users,
    count_clicks,
    with_blacklist_flag,
)
from clickloom.operators.joins import as_of_join
from clickloom.plans.ads.log import read_clicks
from clickloom.sources.schemas import ACTIONS, BLACKLIST
from clickloom.sources.tables import read_table
from clickloom.workspace import materialize


def ad_billable_clicks(
    spark: SparkSession, source: str, *, threshold: int = BAN_THRESHOLD
) -> DataFrame:
    """Split each ad's daily clicks into banned, billable and duplicate counts for invoicing.

    A ban applies retroactively to all of a user's clicks. The remaining clicks are deduplicated by
    timestamp, location, user and ad: one per group is billable and the rest count as duplicates.
    """
    distinct_clicks = count_clicks(
        read_clicks(spark, source), *COUNTER_KEYS, "millis", "area", "city"
    )
    counters = materialize(
        distinct_clicks.groupBy(*COUNTER_KEYS).agg(
            F.sum("click_count").alias("click_count"), F.count("*").alias("different")
        )
    )
    banned_users = find_banned_users(
        counters, read_table(spark, source, BLACKLIST), threshold
    )
    is_banned = F.col("listed")
    click_count = F.col("click_count")
    distinct_count = F.col("different")
    return (
        with_blacklist_flag(counters, banned_users)
        .groupBy("day", "ad_id")
        .agg(
            F.sum(click_count).alias("click_count"),
            F.sum(F.when(is_banned, click_count).otherwise(0)).alias("banned_count"),
            F.sum(F.when(is_banned, 0).otherwise(distinct_count)).alias(
                "billable_count"
            ),
            F.sum(F.when(is_banned, 0).otherwise(click_count - distinct_count)).alias(
                "duplicate_count"
            ),
        )
    )


def ad_order_attribution(
    spark: SparkSession, source: str, *, hours: int = 24
) -> DataFrame:
    """Count orders per ad using last-click attribution with a lookback window of ``hours``.

    Ties within a millisecond go to the later record. Multiple orders can be attributed to one click.
    """
    parsed_clicks = read_clicks(spark, source)
    clicks = materialize(
        parsed_clicks.select("user_id", "millis", "record_id", "ad_id")
    )
    orders = (
        get_order_events(read_table(spark, source, ACTIONS))
        .groupBy("user_id", "millis")
        .count()
    )
    attributed_orders = (
        as_of_join(
            orders, clicks, ["user_id"], "millis", hours * HOUR_MS, chunk_width=HOUR_MS
        )
        .groupBy("ad_id")
        .agg(
            F.sum("count").alias("order_count"),
            F.count_distinct("user_id").alias("buyer_count"),
        )
    )
    return (
        count_clicks(clicks, "ad_id").join(attributed_orders, "ad_id", "left").fillna(0)
    )
