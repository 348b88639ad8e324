"""Ad audience profiles, reach and overlap."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickloom.operators.ad_clicks import count_clicks
from clickloom.operators.sketches import (
    estimate_distinct_users,
    upsert_sketches,
    user_sketches,
)
from clickloom.plans.ads.log import read_clicks
from clickloom.sources.schemas import USERS
from clickloom.sources.tables import read_table
from clickloom.workspace import materialize, resolve_output_path


def ad_audience_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile each ad's audience by profession, relative to the audience of all ads.

    An ``affinity`` of 2 means that a profession is twice as common among this ad's users.
    """
    users = read_table(spark, source, USERS).select(
        F.col("user_id").cast("string"), F.col("professional").alias("profession")
    )
    user_ad_clicks = materialize(
        count_clicks(read_clicks(spark, source), "user_id", "ad_id")
        .join(users, "user_id", "left")
        .fillna({"profession": "unknown"})
    )
    baseline_counts = (
        user_ad_clicks.select("user_id", "profession")
        .distinct()
        .groupBy("profession")
        .count()
    )
    baseline_share = F.col("count") / baseline_counts.agg(F.sum("count")).scalar()
    user_share = F.col("user_count") / F.sum("user_count").over(
        Window.partitionBy("ad_id")
    )
    return (
        user_ad_clicks.groupBy("ad_id", "profession")
        .agg(
            F.sum("click_count").alias("click_count"), F.count("*").alias("user_count")
        )
        .withColumn("user_share", user_share)
        .join(baseline_counts, "profession")
        .withColumn("affinity", F.col("user_share") / baseline_share)
        .select(
            "ad_id", "profession", "click_count", "user_count", "user_share", "affinity"
        )
    )


def estimate_reach_between(
    sketches: DataFrame, start_date: str | None, end_date: str | None
) -> DataFrame:
    """Merge daily sketches into each ad's clicks and estimated users for an inclusive date range."""
    if start_date:
        sketches = sketches.filter(F.col("day") >= start_date)
    if end_date:
        sketches = sketches.filter(F.col("day") <= end_date)
    return sketches.groupBy("ad_id").agg(
        F.sum("click_count").alias("click_count"),
        estimate_distinct_users().alias("user_estimate"),
    )


def ad_reach_approx(
    spark: SparkSession,
    source: str,
    *,
    destination: str | None = None,
    load: str | None = None
) -> DataFrame:
    """Estimate the distinct users that each ad reaches per day and overall.

    The log is upserted into the stored daily sketches as one ``load``, so reloading is idempotent.
    Results are computed from the sketches alone, so they include days whose raw log has expired.
    """
    sketches = upsert_sketches(
        user_sketches(read_clicks(spark, source), "ad_id", "day"),
        resolve_output_path(spark, destination, "ad_reach"),
        source,
        load,
    )
    daily_reach = sketches.groupBy(
        "ad_id", F.col("day").cast("string").alias("period")
    ).agg(
        F.sum("click_count").alias("click_count"),
        estimate_distinct_users().alias("user_estimate"),
    )
    return daily_reach.unionByName(
        estimate_reach_between(sketches, None, None).withColumn("period", F.lit("all"))
    )


def ad_audience_overlap_approx(
    spark: SparkSession, source: str, *, ads: int = 20
) -> DataFrame:
    """Estimate the audience union and intersection for each pair of the most clicked ``ads``."""
    top_ads = (
        user_sketches(read_clicks(spark, source), "ad_id")
        .orderBy(F.desc("click_count"), "ad_id")
        .limit(ads)
        .agg(F.sort_array(F.collect_list(F.struct("ad_id", "users"))).alias("ads"))
    )
    pairs = top_ads.select("ads", F.posexplode("ads").alias("position", "a")).select(
        "a", F.explode(F.slice("ads", F.col("position") + 2, ads)).alias("b")
    )
    size_a = F.hll_sketch_estimate("a.users")
    size_b = F.hll_sketch_estimate("b.users")
    union_size = F.hll_sketch_estimate(F.hll_union("a.users", "b.users"))
    intersection_size = F.greatest(
        F.least(size_a + size_b - union_size, size_a, size_b, union_size), F.lit(0)
    )
    return pairs.select(
        F.col("a.ad_id").alias("ad_a"),
        F.col("b.ad_id").alias("ad_b"),
        union_size.alias("union_estimate"),
        intersection_size.alias("shared_estimate"),
    )
