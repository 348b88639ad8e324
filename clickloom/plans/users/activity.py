"""User activity profiles, cohort retention and active user counts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickloom.functions.actions import has_session, is_click, is_order, is_payment
from clickloom.functions.times import slot, week_start
from clickloom.operators.actions import with_event_time
from clickloom.operators.joins import salted_join
from clickloom.operators.ordered import with_running_aggregate
from clickloom.operators.ranking import top_per_group
from clickloom.sources.schemas import ACTIONS, CITIES, USERS
from clickloom.sources.tables import read_table, overwrite_table
from clickloom.workspace import (
    materialize,
    materialize_with_metrics,
    resolve_output_path,
)


def _get_favourite_categories(actions: DataFrame) -> DataFrame:
    category = F.col("click_category_id").alias("top_category_id")
    counts = actions.filter(is_click()).groupBy("user_id", category).count()
    return top_per_group(
        counts, ["user_id"], [F.desc("count"), "top_category_id"], 1
    ).drop("count")


def user_activity_profile(
    spark: SparkSession, source: str, *, destination: str | None = None
) -> DataFrame:
    """Rebuild the profile table: each user's recency, frequency, purchases and favourite category.

    Includes both registered users with no actions and unregistered users with actions.
    ``activity_percentile`` is the fraction of all users with fewer actions.
    """
    actions = with_event_time(read_table(spark, source, ACTIONS))
    count_exprs = {
        "action_count": F.count("*"),
        "order_count": F.count_if(is_order()),
        "pay_count": F.count_if(is_payment()),
        "session_count": F.count_distinct(F.when(has_session(), F.col("session_id"))),
        "active_days": F.count_distinct("day"),
    }
    activity = actions.groupBy("user_id").agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        F.max("acted_at").alias("last_action_at"),
    )
    users, metrics = materialize_with_metrics(
        read_table(spark, source, USERS)
        .select("user_id", F.lit(True).alias("registered"))
        .join(
            activity.join(_get_favourite_categories(actions), "user_id", "left"),
            "user_id",
            "full",
        )
        .fillna({"registered": False, **dict.fromkeys(count_exprs, 0)}),
        users=F.count("*"),
    )
    cumulative_counts = with_running_aggregate(
        users.groupBy("action_count").count(),
        [],
        ["action_count"],
        slot("action_count", 4096),
        less_active=(F.sum, F.col("count")),
    )
    percentile = F.coalesce("less_active", F.lit(0)) / metrics["users"]
    percentiles = cumulative_counts.select(
        "action_count", percentile.alias("activity_percentile")
    )
    ranked = salted_join(users, materialize(percentiles), ["action_count"])
    profiles = ranked.select(*users.columns, "activity_percentile")
    return overwrite_table(
        profiles, resolve_output_path(spark, destination, "user_profiles")
    )


def weekly_retention(spark: SparkSession, source: str) -> DataFrame:
    """Compute weekly retention for cohorts defined by each user's first active week."""
    actions = with_event_time(read_table(spark, source, ACTIONS))
    user_weeks = actions.select("user_id", week_start("day").alias("week")).distinct()
    week_offset = (F.datediff("week", "cohort_week") / 7).cast("int")
    return (
        user_weeks.withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("user_id"))
        )
        .groupBy("cohort_week", week_offset.alias("week_offset"))
        .agg(F.count("*").alias("active_users"))
        .withColumn(
            "cohort_size", F.max("active_users").over(Window.partitionBy("cohort_week"))
        )
        .withColumn("retention", F.col("active_users") / F.col("cohort_size"))
    )


def daily_active_users(spark: SparkSession, source: str) -> DataFrame:
    """Compute exact daily counts of active users, new users and rolling 7- and 30-day active users.

    Each active day represents its user in the rolling counts until their next active day. Rows are
    therefore pre-aggregated by gap length, and only the counts are exploded over the days covered.
    """
    week_days, month_days = 7, 30
    user_days = (
        with_event_time(read_table(spark, source, ACTIONS))
        .select("user_id", "day")
        .distinct()
    )
    user_window = Window.partitionBy("user_id").orderBy("day")
    gap_days = F.least(
        F.datediff(F.lead("day").over(user_window), "day"), F.lit(month_days)
    )
    age_days = F.col("age")
    user_count = F.col("count")
    return (
        user_days.select(
            "day",
            gap_days.alias("pause"),
            F.lag("day").over(user_window).isNull().alias("new"),
        )
        .groupBy("day", "pause", "new")
        .count()
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("pause") - 1)))
        .groupBy(F.date_add("day", age_days).alias("day"))
        .agg(
            F.sum(F.when(age_days == 0, user_count)).alias("active_users"),
            F.sum(
                F.when((age_days == 0) & F.col("new"), user_count).otherwise(0)
            ).alias("new_users"),
            F.sum(F.when(age_days < week_days, user_count)).alias("active_users_7d"),
            F.sum(user_count).alias("active_users_30d"),
        )
        .filter(F.col("active_users").isNotNull())
    )


def area_city_action_totals(spark: SparkSession, source: str) -> DataFrame:
    """Count actions, clicks, orders, payments and distinct users by city, by area and overall."""
    count_conditions = {
        "action_count": F.lit(True),
        "click_count": is_click(),
        "order_count": is_order(),
        "pay_count": is_payment(),
    }
    city_user_counts = materialize(
        read_table(spark, source, ACTIONS)
        .groupBy("city_id", "user_id")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        .join(
            read_table(spark, source, CITIES).select("city_id", "area"),
            "city_id",
            "left",
        )
        .fillna({"area": "unknown"})
    )

    def aggregate_level(level: str, *keys: str) -> DataFrame:
        totals = city_user_counts.groupBy(*keys).agg(
            *(
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in count_conditions
            ),
            F.count_distinct("user_id").alias("user_count"),
        )
        return totals.select(F.lit(level).alias("level"), "*")

    # Unlike a rollup, this keeps the grand total row when there are no actions.
    return (
        aggregate_level("city", "area", "city_id")
        .unionByName(aggregate_level("area", "area"), allowMissingColumns=True)
        .unionByName(aggregate_level("total"), allowMissingColumns=True)
    )
