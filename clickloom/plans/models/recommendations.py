"""Recommend products that a user hasn't clicked yet but is likely to.

A product's score is its popularity, boosted by the user's preference for its category. Products are
ranked by popularity within groups (``shelf``): one per category and one global group. A user's top
n unseen products must be among the top n unseen products of at least one of their groups. Only
these candidates are scored, which avoids a cross join of users with the full catalog.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.defaults import HOLDOUT_START
from clickloom.functions.actions import NO_ID
from clickloom.functions.times import slot
from clickloom.operators.actions import with_event_time
from clickloom.operators.joins import salted_join
from clickloom.operators.ordered import with_running_aggregate
from clickloom.operators.products import product_clicks
from clickloom.operators.ranking import top_per_group
from clickloom.sources.schemas import ACTIONS
from clickloom.sources.tables import read_table, overwrite_table
from clickloom.workspace import (
    materialize,
    materialize_with_metrics,
    resolve_output_path,
)

# Pseudo-count of views that smooths each user's preferences toward the global distribution.
_PRIOR_VIEWS = 40

_RANKS_PER_BLOCK = 16


def _explode_product_groups(views: DataFrame) -> DataFrame:
    return views.withColumn("shelf", F.explode(F.array("category_id", F.lit(NO_ID))))


def _rank_products_by_group(views: DataFrame) -> DataFrame:
    """Return each group's products with their total ``views`` and zero-based rank (``place``)."""
    view_counts = (
        _explode_product_groups(views)
        .groupBy("shelf", "product_id")
        .agg(F.sum("views").alias("views"))
    )
    return with_running_aggregate(
        view_counts,
        ["shelf"],
        [F.desc("views"), "product_id"],
        F.struct(-F.col("views"), slot("product_id", 1 << 20)),
        place=(F.sum, F.lit(1)),
    ).fillna(0, ["place"])


def _compute_user_preferences(views: DataFrame, total_views: int | None) -> DataFrame:
    """Compute the ``seen`` product count and the popularity ``weight`` per user and group."""
    group_views = _explode_product_groups(views)
    user_affinity = F.when(F.col("shelf") == NO_ID, 0).otherwise(
        F.col("views") / F.col("shelf_views")
    )
    user_totals = group_views.groupBy("user_id", "shelf").agg(
        F.sum("views").alias("views"), F.count("*").alias("seen")
    )
    group_totals = materialize(
        group_views.groupBy("shelf").agg(F.sum("views").alias("shelf_views"))
    )
    weight = (user_affinity + _PRIOR_VIEWS / F.lit(total_views)).alias("weight")
    return salted_join(user_totals, group_totals, ["shelf"]).select(
        "user_id", "shelf", "seen", weight
    )


def recommend(
    preferences: DataFrame, rankings: DataFrame, seen: DataFrame, limit: int
) -> DataFrame:
    """Return each user's top ``limit`` products, excluding the user-product pairs in ``seen``."""
    rank_limit = F.col("seen") + limit
    blocks = F.explode(F.sequence(F.lit(0), slot(rank_limit - 1, _RANKS_PER_BLOCK)))
    candidates = salted_join(
        preferences.withColumn("block", blocks),
        rankings.withColumn("block", slot("place", _RANKS_PER_BLOCK)),
        ["shelf", "block"],
    )
    scores = (
        candidates.filter(F.col("place") < rank_limit)
        .groupBy("user_id", "product_id")
        .agg(F.max(F.col("weight") * F.col("views")).alias("score"))
        .join(seen, ["user_id", "product_id"], "left_anti")
    )
    sort_order = [F.desc("score"), "product_id"]
    top_products = top_per_group(scores, ["user_id"], sort_order, limit, "product_rank")
    return top_products.select("user_id", "product_rank", "product_id", "score")


def product_recommendations(
    spark: SparkSession,
    source: str,
    *,
    cutoff: str = HOLDOUT_START,
    limit: int = 10,
    model: str | None = None,
    destination: str | None = None,
) -> DataFrame:
    """Recommend unseen products to each user and overwrite the recommendations table.

    Views are clicks deduplicated by user, product and day, so repeat clicks don't inflate scores.
    """
    clicks = with_event_time(product_clicks(read_table(spark, source, ACTIONS))).filter(
        F.col("day") < cutoff
    )
    group_keys = (
        "user_id",
        "product_id",
        F.col("click_category_id").alias("category_id"),
    )
    views, metrics = materialize_with_metrics(
        clicks.groupBy(*group_keys).agg(F.count_distinct("day").alias("views")),
        views=F.sum("views"),
    )
    model = resolve_output_path(spark, model, "recommender")
    rankings = overwrite_table(_rank_products_by_group(views), f"{model}/shelves")
    preferences = overwrite_table(
        _compute_user_preferences(views, metrics["views"]), f"{model}/tastes"
    )
    destination = resolve_output_path(spark, destination, "recommendations")
    return overwrite_table(recommend(preferences, rankings, views, limit), destination)
