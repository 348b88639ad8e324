"""Find item pairs that meet an overlap threshold, avoiding a full self-join on frequent topics.

Items, such as products or users, belong to topics, such as sessions, baskets or ads. The overlap
of two items is the total weight of the topics they share.

This is an exact set-similarity join using prefix filtering (Chaudhuri et al., 2006). An item that
requires an overlap of n can defer its most frequent topics (its suffix) up to a weight of n - 1,
because any match must also share another topic. Candidates are generated from the remaining, rarer
topics (its prefix), and the suffix is only used to verify them. Hot topics such as the guest
session, a very large basket or the top ad therefore generate no candidate pairs themselves.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.operators.joins import find_hot_keys, salted_join
from clickloom.workspace import materialize

# Topics with at most this many items are cheaper to self-join than to verify by lookup.
SMALL_CROWD = 24

# Join keys with more items than this are salted across multiple tasks.
_HOT_KEY_THRESHOLD = 1_000


def _suffix_columns(memberships: DataFrame, side: str, *shared_cols: str) -> DataFrame:
    item_cols = [
        name
        for name in ("item", "size", "cutoff", "held")
        if name in memberships.columns
    ]
    return memberships.select(
        *shared_cols, *(F.col(name).alias(f"{name}_{side}") for name in item_cols)
    )


def _with_cutoffs(
    memberships: DataFrame,
    join_keys: Sequence[str],
    min_overlap: Callable[[Column], Column],
) -> DataFrame:
    """Add the topic frequency (``crowd``) and each item's ``size``, ``cutoff`` and ``held``.

    Topics with a frequency above an item's cutoff form its suffix, whose total weight is ``held``.
    """
    frequencies = (
        memberships.groupBy(*join_keys)
        .count()
        .groupBy("topic")
        .agg(F.max("count").alias("crowd"))
    )
    with_frequency = materialize(salted_join(memberships, frequencies, ["topic"]))
    item_topics = with_frequency.select("item", "topic", "crowd", "weight")
    if len(join_keys) > 1:
        item_topics = item_topics.distinct()

    # n memberships yield at most sqrt(2n) distinct frequencies, which bounds the window size.
    item_window = Window.partitionBy("item")
    fits_in_suffix = F.sum("weight").over(
        item_window.orderBy(F.desc("crowd"))
    ) < min_overlap(F.col("size"))
    item_stats = (
        item_topics.groupBy("item", "crowd")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("size", F.sum("weight").over(item_window))
        .withColumn("is_held", fits_in_suffix & (F.col("crowd") > SMALL_CROWD))
        .filter(F.col("size") >= min_overlap(F.col("size")))
        .groupBy("item", "size")
        .agg(
            F.max(F.when(~F.col("is_held"), F.col("crowd"))).alias("cutoff"),
            F.sum(F.when(F.col("is_held"), F.col("weight")).otherwise(0)).alias("held"),
        )
    )
    return materialize(
        salted_join(with_frequency.filter(F.col("crowd") > 1), item_stats, ["item"])
    )


def find_overlapping_pairs(
    memberships: DataFrame,
    min_overlap: Callable[[Column], Column],
    min_pair_overlap: Callable[[Column, Column], Column] | None = None,
    at: Sequence[str] = (),
) -> DataFrame:
    """Return pairs ``item_a < item_b`` with sufficient ``overlap``, plus ``size_a`` and ``size_b``.

    ``memberships`` has distinct rows of ``item``, ``topic`` and the topic's ``weight``. ``at`` lists
    additional join keys that must also match for two items to share a topic. An item's size is the
    total weight of its topics. ``min_overlap(size)`` is the threshold for any pair containing the
    item, and ``min_pair_overlap(size_a, size_b)`` can raise the threshold for a specific pair.
    """
    join_keys = ["topic", *at]
    memberships = _with_cutoffs(materialize(memberships), join_keys, min_overlap)
    size_a, size_b = F.col("size_a"), F.col("size_b")
    threshold = F.greatest(
        min_overlap(size_a),
        min_overlap(size_b),
        *([min_pair_overlap(size_a, size_b)] if min_pair_overlap else []),
    )

    # Side a has the lower cutoff, so every shared topic either matches here or is in a's suffix.
    prefix_rows = memberships.filter(F.col("crowd") <= F.col("cutoff"))
    a_is_lower = (F.col("cutoff_a") < F.col("cutoff_b")) | (
        (F.col("cutoff_a") == F.col("cutoff_b")) & (F.col("item_a") < F.col("item_b"))
    )
    prefix_matches = salted_join(
        _suffix_columns(prefix_rows, "a", *join_keys, "weight"),
        _suffix_columns(prefix_rows, "b", *join_keys).hint("merge"),
        join_keys,
        hot=find_hot_keys(prefix_rows, join_keys, _HOT_KEY_THRESHOLD),
    ).filter(a_is_lower & (F.least(size_a, size_b) >= threshold))

    def sum_topic_weights(
        matches: DataFrame, output_col: str, *pair_cols: str
    ) -> DataFrame:
        topics = matches.select(*pair_cols, "topic", "weight")
        return (
            (topics.distinct() if at else topics)
            .groupBy(*pair_cols)
            .agg(F.sum("weight").alias(output_col))
        )

    candidates = sum_topic_weights(
        prefix_matches, "met", "item_a", "item_b", "size_a", "size_b", "held_a"
    )
    candidates = materialize(
        candidates.filter(F.col("met") + F.col("held_a") >= threshold)
    )

    item_topics = memberships.select("item", *join_keys, "weight")
    suffix_rows = item_topics.filter(memberships["crowd"] > memberships["cutoff"])
    pairs_to_verify = candidates.filter(F.col("held_a") > 0).select("item_a", "item_b")
    suffix_probes = salted_join(
        pairs_to_verify,
        _suffix_columns(suffix_rows, "a", *join_keys, "weight"),
        ["item_a"],
    )
    suffix_matches = suffix_probes.join(
        _suffix_columns(item_topics, "b", *join_keys),
        ["item_b", *join_keys],
        "left_semi",
    )

    in_order = F.col("item_a") < F.col("item_b")
    return (
        candidates.join(
            sum_topic_weights(suffix_matches, "more", "item_a", "item_b"),
            ["item_a", "item_b"],
            "left",
        )
        .select(
            F.least("item_a", "item_b").alias("item_a"),
            F.greatest("item_a", "item_b").alias("item_b"),
            F.when(in_order, size_a).otherwise(size_b).alias("size_a"),
            F.when(in_order, size_b).otherwise(size_a).alias("size_b"),
            (F.col("met") + F.coalesce("more", F.lit(0))).alias("overlap"),
        )
        .filter(F.col("overlap") >= threshold)
    )
