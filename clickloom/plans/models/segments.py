"""Segments of users with similar interests."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickloom.functions.actions import is_click
from clickloom.operators.joins import salted_join
from clickloom.sources.schemas import ACTIONS
from clickloom.sources.tables import read_table, overwrite_table
from clickloom.workspace import (
    materialize,
    materialize_with_metrics,
    resolve_output_path,
)


def _sparse_vector(size: int, entries: Column) -> Column:
    """Build a sparse ML vector from ``(dimension, share)`` entries, via JSON to stay in the JVM."""
    vector = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        entries["dimension"].alias("indices"),
        entries["share"].alias("values"),
    )
    vector_json = F.to_json(F.struct(vector.alias("vector")))
    return F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def _cluster(category_shares: DataFrame, segments: int, seed: int) -> DataFrame:
    """Assign each user a ``segment`` by running k-means on their click shares per category."""
    feature_index = (
        F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("category_id")) - 1
    )
    categories, metrics = materialize_with_metrics(
        category_shares.select("category_id")
        .distinct()
        .withColumn("dimension", feature_index),
        width=F.count("*"),
    )
    if not metrics["width"]:
        return category_shares.select("user_id", F.lit(0).alias("segment"))
    vectors = materialize(
        salted_join(category_shares, categories, ["category_id"])
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_list(F.struct("dimension", "share"))).alias("mix"))
        .select(
            "user_id", _sparse_vector(metrics["width"], F.col("mix")).alias("features")
        )
    )
    k_means = KMeans(
        k=segments, seed=seed, maxIter=100, tol=1e-3, predictionCol="segment"
    )
    return k_means.fit(vectors).transform(vectors).select("user_id", "segment")


def user_interest_segments(
    spark: SparkSession,
    source: str,
    *,
    segments: int = 8,
    seed: int = 1,
    model: str | None = None
) -> DataFrame:
    """Cluster users into segments by the distribution of their clicks across categories.

    A user's feature vector holds each category's share of their clicks, and a segment's centroid is
    the mean of its members' vectors. ``distance`` is the Euclidean distance between the two. The
    centroids are written to ``model`` as ``(segment, category_id, centre)``.
    """
    clicks = read_table(spark, source, ACTIONS).filter(is_click())
    category_shares = materialize(
        clicks.groupBy("user_id", F.col("click_category_id").alias("category_id"))
        .count()
        .withColumn("click_count", F.sum("count").over(Window.partitionBy("user_id")))
        .withColumn("share", F.col("count") / F.col("click_count"))
        .drop("count")
    )
    members = materialize(
        category_shares.join(_cluster(category_shares, segments, seed), "user_id")
    )

    # Each member's shares sum to 1, so a segment's shares sum to its number of members.
    segment_window = Window.partitionBy("segment")
    mean_share = F.col("share") / F.sum("share").over(segment_window)
    share_totals = members.groupBy("segment", "category_id").agg(
        F.sum("share").alias("share")
    )
    centroids = overwrite_table(
        share_totals.select("segment", "category_id", mean_share.alias("centre")),
        resolve_output_path(spark, model, "interest_segments"),
    ).withColumn("length", F.sum(F.col("centre") ** 2).over(segment_window))

    # Squared distance is the centroid's squared norm plus a correction for nonzero user features.
    correction = F.sum(F.col("share") * (F.col("share") - 2 * F.col("centre")))
    return (
        members.join(centroids, ["segment", "category_id"])
        .groupBy("user_id", "click_count", "segment")
        .agg(
            F.sqrt(F.greatest(F.max("length") + correction, F.lit(0.0))).alias(
                "distance"
            )
        )
    )
