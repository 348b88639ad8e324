"""Category rankings by week, by customer segment and without abusive users."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickloom.defaults import BAN_THRESHOLD
from clickloom.functions.actions import has_session
from clickloom.functions.times import week_start
from clickloom.operators.actions import with_event_time
from clickloom.operators.ad_clicks import (
    COUNTER_KEYS,
    find_banned_users,
    count_clicks,
    parse_clicks,
)
from clickloom.operators.categories import (
    count_category_actions,
    hottest,
    category_rank_order,
    hottest_per_group,
    roll_up_category_counts,
)
from clickloom.sources.schemas import ACTIONS, BLACKLIST, CLICK_LOG, USERS
from clickloom.sources.tables import read_table

MAX_PLAUSIBLE_AGE = 119
UNKNOWN_AGE_BAND = -1


def category_rank_movement(spark: SparkSession, source: str) -> DataFrame:
    """Return each category's weekly rank and its rank in the previous calendar week."""
    actions = with_event_time(read_table(spark, source, ACTIONS))
    weekly_counts = count_category_actions(
        actions, week_start("day").alias("week_start")
    )
    rank_window = Window.partitionBy("week_start").orderBy(*category_rank_order())
    previous_week_window = (
        Window.partitionBy("category_id")
        .orderBy(F.unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    ranked = weekly_counts.withColumn("week_rank", F.row_number().over(rank_window))
    return ranked.withColumn(
        "previous_rank", F.max("week_rank").over(previous_week_window)
    )


def top_categories_by_segment(
    spark: SparkSession, source: str, *, limit: int = 10
) -> DataFrame:
    """Rank the top categories for each ten-year age band and gender.

    Actions are pre-aggregated to one row per user and category, so the guest account does not
    skew the join with user profiles.
    """
    user_counts = count_category_actions(read_table(spark, source, ACTIONS), "user_id")
    age = F.col("age")
    age_band = F.when(age.between(1, MAX_PLAUSIBLE_AGE), age - age % 10).otherwise(
        UNKNOWN_AGE_BAND
    )
    segment_counts = roll_up_category_counts(
        user_counts.join(read_table(spark, source, USERS), "user_id", "left"),
        age_band.alias("age_band"),
        F.coalesce("gender", F.lit("unknown")).alias("gender"),
    )
    return hottest_per_group(segment_counts, ["age_band", "gender"], limit)


def top_categories_without_bots(
    spark: SparkSession, source: str, *, limit: int = 10, threshold: int = BAN_THRESHOLD
) -> DataFrame:
    """Rank the top categories, excluding actions of users banned for ad-click abuse."""
    ad_counts = count_clicks(
        parse_clicks(read_table(spark, source, CLICK_LOG)), *COUNTER_KEYS
    )
    banned_users = find_banned_users(
        ad_counts, read_table(spark, source, BLACKLIST), threshold
    )
    user_counts = count_category_actions(read_table(spark, source, ACTIONS), "user_id")
    cast_counts = user_counts.withColumn("user_id", F.col("user_id").cast("string"))
    return hottest(
        roll_up_category_counts(cast_counts.join(banned_users, "user_id", "left_anti")),
        limit,
    )


def category_session_conversion(spark: SparkSession, source: str) -> DataFrame:
    """Compute session-level click-to-order and order-to-payment conversion rates per category."""
    actions = read_table(spark, source, ACTIONS).filter(has_session())
    has_order = F.col("order_count") > 0
    has_payment = F.col("pay_count") > 0
    return (
        count_category_actions(actions, "session_id")
        .filter(F.col("click_count") > 0)
        .groupBy("category_id")
        .agg(
            F.count("*").alias("click_sessions"),
            F.count_if(has_order).alias("order_sessions"),
            F.count_if(has_order & has_payment).alias("pay_sessions"),
        )
        .withColumn("order_rate", F.col("order_sessions") / F.col("click_sessions"))
        .withColumn("pay_rate", F.try_divide("pay_sessions", "order_sessions"))
    )
