"""Mergeable HyperLogLog sketches for approximate distinct user counts."""

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.sources.files import exists
from clickloom.sources.tables import overwrite_table
from clickloom.workspace import materialize

# 2^13 registers: at most 8 KB per sketch, and a standard error of 1.15% after merging.
SKETCH_BITS = 13


def user_sketches(clicks: DataFrame, *keys: str | Column) -> DataFrame:
    """Aggregate clicks by ``keys`` into an exact ``click_count`` and an HLL sketch of ``users``."""
    # Hash the ids first, because the sketch ignores empty strings.
    user_sketch = F.hll_sketch_agg(F.xxhash64("user_id"), SKETCH_BITS)
    return clicks.groupBy(*keys).agg(
        F.count("*").alias("click_count"), user_sketch.alias("users")
    )


def estimate_distinct_users() -> Column:
    """Return an aggregate expression that merges sketches and estimates their distinct users."""
    return F.hll_sketch_estimate(F.hll_union_agg("users"))


def _has_click_count_decrease(existing: DataFrame, incoming: DataFrame) -> bool:
    keys = [name for name in incoming.columns if name not in ("click_count", "users")]
    deltas = incoming.unionByName(
        existing.withColumn("click_count", -F.col("click_count"))
    )
    return (
        not deltas.groupBy(*keys)
        .agg(F.sum("click_count").alias("by"))
        .filter("by < 0")
        .isEmpty()
    )


def upsert_sketches(
    sketches: DataFrame, path: str, source: str, load_id: str | None
) -> DataFrame:
    """Upsert one load's daily ``sketches`` into the table at ``path`` and return the full table.

    Sketches are stored per load and day, so late-arriving rows add to their day. A load overwrites
    only the partition for its ``load_id``. Without an id, the load is identified by ``source``,
    whose click counts may increase between runs but must not decrease.
    """
    spark = sketches.sparkSession
    partition_path = f"{path}/load={hashlib.sha256((load_id or source.rstrip('/')).encode()).hexdigest()[:32]}"
    if not load_id and exists(spark, partition_path):
        sketches = materialize(sketches)
        if _has_click_count_decrease(
            spark.read.schema(sketches.schema).parquet(partition_path), sketches
        ):
            raise ValueError(
                f"{source} has lost clicks since it was loaded. Name the new load."
            )
    overwrite_table(sketches, partition_path, "day")
    schema = sketches.withColumn("load", F.lit("")).schema
    return spark.read.schema(schema).parquet(path).select(*sketches.columns)
