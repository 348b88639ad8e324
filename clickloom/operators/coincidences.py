"""Find item pairs that co-occur on multiple topics, avoiding a full self-join of each bucket.

A bucket is a ``(topic, moment)`` key. Items that co-occur on two or more topics share a pair of
buckets. Such a pair is selective even when each bucket is large, so bucket pairs are the join key.
High-activity items, for which generating bucket pairs would cost more than matching every item in
their buckets, are joined on single buckets instead. Both strategies give exact results.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.operators.joins import find_hot_keys, salted_join
from clickloom.workspace import materialize

# Buckets per item: always join on bucket pairs up to the low threshold, never above the high one.
LOW_ACTIVITY_THRESHOLD = 32
HIGH_ACTIVITY_THRESHOLD = 1_000

# Join keys with more items than this are salted across multiple tasks.
_HOT_KEY_THRESHOLD = 1_000


def _skew_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    renamed = right.selectExpr(*keys, "item AS other", "is_busy AS other_is_busy").hint(
        "merge"
    )
    return salted_join(
        renamed, left, keys, hot=find_hot_keys(right, keys, _HOT_KEY_THRESHOLD)
    )


def find_candidate_pairs(occurrences: DataFrame, min_topics: int) -> DataFrame:
    """Return ``(item, other, topics)`` for all topics of pairs that may reach ``min_topics``."""
    bucket_keys = ["topic", "moment"]
    occurrences = materialize(occurrences)
    bucket_sizes = materialize(
        occurrences.groupBy(*bucket_keys).count().filter(F.col("count") > 1)
    )
    cooccurring = materialize(salted_join(occurrences, bucket_sizes, bucket_keys))
    degree = F.count("*")
    pairs_cost_more = (degree > LOW_ACTIVITY_THRESHOLD) & (
        degree * degree > 2 * F.sum("count")
    )
    is_busy = (
        pairs_cost_more | (degree > HIGH_ACTIVITY_THRESHOLD) | F.lit(min_topics < 2)
    )
    item_stats = cooccurring.groupBy("item").agg(
        degree.alias("moments"), is_busy.alias("is_busy")
    )
    candidates = materialize(
        salted_join(
            cooccurring, item_stats.filter(F.col("moments") >= min_topics), ["item"]
        ).select("item", "is_busy", F.struct(*bucket_keys).alias("first"))
    )

    bucket_pairs = (
        candidates.filter(~F.col("is_busy"))
        .groupBy("item", "is_busy")
        .agg(F.collect_list("first").alias("own"))
        .withColumn("first", F.explode("own"))
        .select("item", "is_busy", "first", F.explode("own").alias("second"))
        .filter(F.col("first.topic") < F.col("second.topic"))
    )
    is_ordered = F.col("item") < F.col("other")
    by_pair = _skew_join(bucket_pairs, bucket_pairs, ["first", "second"]).filter(
        is_ordered
    )
    dedup_filter = is_ordered | ~F.col("other_is_busy")
    by_bucket = _skew_join(candidates.filter("is_busy"), candidates, ["first"]).filter(
        dedup_filter
    )
    return by_pair.selectExpr(
        "item", "other", "array(first.topic, second.topic) AS topics"
    ).union(by_bucket.select("item", "other", F.array("first.topic")))


def find_cooccurring_pairs(df: DataFrame, min_topics: int) -> DataFrame:
    """Return pairs ``item_a < item_b`` that share a ``moment`` on at least ``min_topics`` topics.

    ``df`` must contain distinct rows of ``item``, ``topic`` and ``moment``.
    """
    cols = [
        F.least("item", "other").alias("item_a"),
        F.greatest("item", "other").alias("item_b"),
    ]
    pairs = (
        find_candidate_pairs(df, min_topics)
        .select(*cols, F.explode("topics"))
        .distinct()
    )
    return (
        pairs.groupBy("item_a", "item_b")
        .count()
        .filter(F.col("count") >= min_topics)
        .drop("count")
    )
