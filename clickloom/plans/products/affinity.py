"""Product and category co-occurrence in orders and sessions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.actions import has_session
from clickloom.operators.actions import get_order_baskets
from clickloom.operators.overlap import find_overlapping_pairs
from clickloom.operators.products import product_clicks
from clickloom.operators.sequences import frequent_subsequences, min_support_count
from clickloom.sources.schemas import ACTIONS
from clickloom.sources.tables import read_table
from clickloom.workspace import materialize_with_metrics


def products_ordered_together(
    spark: SparkSession, source: str, *, min_orders: int = 3
) -> DataFrame:
    """Find product pairs ordered together and their lift, for bundling and cross-selling.

    Lift is the ratio of a pair's observed order count to its expected count under independence.
    """
    orders = get_order_baskets(read_table(spark, source, ACTIONS), "order_product_ids")
    basket_counts = orders.groupBy("items").agg(F.count("*").alias("weight"))
    baskets, metrics = materialize_with_metrics(
        basket_counts.withColumn("topic", F.monotonically_increasing_id()),
        orders=F.sum("weight"),
    )
    basket_items = baskets.select(F.explode("items").alias("item"), "topic", "weight")
    expected_count = F.col("size_a") * (F.col("size_b") / F.lit(metrics["orders"]))
    return find_overlapping_pairs(basket_items, lambda size: F.lit(min_orders)).select(
        F.col("item_a").alias("product_a"),
        F.col("item_b").alias("product_b"),
        F.col("overlap").alias("pair_count"),
        (F.col("overlap") / expected_count).alias("lift"),
    )


def similar_products_approx(
    spark: SparkSession,
    source: str,
    *,
    min_similarity: float = 0.2,
    min_sessions: int = 10,
) -> DataFrame:
    """Find products that are clicked in largely the same sessions, to offer as substitutes.

    Similarity is the Jaccard index of two products' session sets. Consumers tolerate a few missing
    pairs, but the result is exact: at such a low threshold, LSH would hash every product in the
    guest session into the same few buckets, so exact prefix filtering is cheaper.
    """
    clicks = product_clicks(read_table(spark, source, ACTIONS)).filter(has_session())
    product_sessions = clicks.select(
        F.col("product_id").alias("item"),
        F.col("session_id").alias("topic"),
        F.lit(1).alias("weight"),
    ).distinct()
    # Relax the threshold slightly so rounding never prunes a pair that lies exactly on it.
    threshold = min_similarity * (1 - 1e-9)

    def min_pair_overlap(size: Column, other_size: Column) -> Column:
        return (size + other_size) * (threshold / (1 + threshold))

    def min_item_overlap(size: Column) -> Column:
        min_other_size = F.greatest(size * threshold, F.lit(min_sessions))
        return F.when(
            size >= min_sessions, min_pair_overlap(size, min_other_size)
        ).otherwise(min_sessions)

    overlap = F.col("overlap")
    return (
        find_overlapping_pairs(product_sessions, min_item_overlap, min_pair_overlap)
        .select(
            F.col("item_a").alias("product_a"),
            F.col("item_b").alias("product_b"),
            overlap.alias("shared_sessions"),
            (overlap / (F.col("size_a") + F.col("size_b") - overlap)).alias(
                "similarity"
            ),
        )
        .filter(F.col("similarity") >= min_similarity)
    )


def frequent_category_sets(
    spark: SparkSession,
    source: str,
    *,
    min_share: float = 0.002,
    min_orders: int = 5,
    max_size: int = 4,
) -> DataFrame:
    """Find frequent itemsets of categories that are ordered together."""
    baskets, metrics = materialize_with_metrics(
        get_order_baskets(read_table(spark, source, ACTIONS), "order_category_ids"),
        orders=F.count("*"),
    )
    min_count = min_support_count(metrics["orders"], min_share, min_orders)
    return (
        frequent_subsequences(baskets, min_count, max_size)
        .filter(F.size("pattern") > 1)
        .select(
            F.array_join("pattern", ",").alias("categories"),
            F.size("pattern").alias("set_size"),
            F.col("frequency").alias("order_count"),
            (F.col("frequency") / metrics["orders"]).alias("support"),
        )
    )
