"""The most clicked and best-selling products."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.operators.categories import ACTION_COUNT_COLUMNS, count_actions_by_id
from clickloom.operators.products import product_clicks
from clickloom.operators.ranking import top_per_group
from clickloom.sources.schemas import ACTIONS, CITIES, PRODUCTS
from clickloom.sources.tables import read_table


def _top_products(
    counts: DataFrame, group_key: str, limit: int, products: DataFrame
) -> DataFrame:
    sort_order = [F.desc("click_count"), "product_id"]
    top_products = top_per_group(counts, [group_key], sort_order, limit, "product_rank")
    return top_products.join(
        products.select("product_id", "product_name"), "product_id", "left"
    )


def top_products_by_area(
    spark: SparkSession, source: str, *, limit: int = 3
) -> DataFrame:
    """Find each area's most clicked products, and the city with the most clicks for each."""
    cities = read_table(spark, source, CITIES).filter(F.col("area").isNotNull())
    clicks_by_city = product_clicks(read_table(spark, source, ACTIONS)).groupBy(
        "city_id", "product_id"
    )
    counts = (
        clicks_by_city.count()
        .join(cities, "city_id")
        .groupBy("area", "product_id")
        .agg(
            F.sum("count").alias("click_count"),
            F.max("count").alias("top_city_clicks"),
            F.min(F.struct(-F.col("count"), "city_id", "city_name")).alias("top_city"),
        )
    )
    return _top_products(
        counts, "area", limit, read_table(spark, source, PRODUCTS)
    ).select(
        "area",
        "product_id",
        "product_rank",
        "product_name",
        "click_count",
        F.col("top_city.city_id").alias("top_city_id"),
        F.col("top_city.city_name").alias("top_city_name"),
        (F.col("top_city_clicks") / F.col("click_count")).alias("top_city_share"),
    )


def top_products_by_category(
    spark: SparkSession, source: str, *, limit: int = 10
) -> DataFrame:
    """List each category's most clicked products with their distinct users and click share."""
    clicks = product_clicks(read_table(spark, source, ACTIONS)).withColumnRenamed(
        "click_category_id", "category_id"
    )
    counts = clicks.groupBy("category_id", "product_id").agg(
        F.count("*").alias("click_count"),
        F.count_distinct("user_id").alias("user_count"),
    )
    top_products = _top_products(
        counts, "category_id", limit, read_table(spark, source, PRODUCTS)
    )
    return top_products.join(
        clicks.groupBy("category_id").count(), "category_id"
    ).select(
        "category_id",
        "product_id",
        "product_rank",
        "product_name",
        "click_count",
        "user_count",
        (F.col("click_count") / F.col("count")).alias("click_share"),
    )


def product_action_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count clicks, orders and payments per product, including unsold products and unknown ids."""
    catalog = read_table(spark, source, PRODUCTS).select(
        F.col("product_id").cast("string"),
        F.lit(True).alias("in_catalog"),
        "extend_info",
    )
    counts = count_actions_by_id(read_table(spark, source, ACTIONS), "product")
    return catalog.join(counts, "product_id", "full").fillna(
        {"in_catalog": False, **dict.fromkeys(ACTION_COUNT_COLUMNS, 0)}
    )
