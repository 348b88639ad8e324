"""Exact order statistics of groups that are too large for one task."""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.times import slot

Rank = Callable[[Column], Column]

_BAND_WIDTH = 1 << 16


def percentile_rank(percentile: int) -> Rank:
    """Return a function mapping a group size to the rank of ``percentile`` (nearest-rank method)."""
    return lambda total: F.call_function("div", total * percentile + 99, F.lit(100))


def values_at_ranks(
    histogram: DataFrame, keys: Sequence[str], value: str, count: str, **ranks: Rank
) -> DataFrame:
    """Return each group's values at the 1-based ``ranks``, given as functions of the group size.

    ``histogram`` has one row per group and integer ``value``, with its ``count``. Values are
    bucketed by range, and cumulative bucket counts identify the buckets that contain a requested
    rank. Only those buckets are sorted.
    """

    def contains_rank(
        rank_col: str, cumulative_count: Column, count_col: str
    ) -> Column:
        return (cumulative_count - F.col(count_col) < F.col(rank_col)) & (
            F.col(rank_col) <= cumulative_count
        )

    bucketed = histogram.withColumn("_band", slot(value, _BAND_WIDTH))
    group_window = Window.partitionBy(*keys)
    target_buckets = (
        bucketed.groupBy(*keys, "_band")
        .agg(F.sum(count).alias("_size"))
        .withColumn("_reached", F.sum("_size").over(group_window.orderBy("_band")))
        .withColumns(
            {
                name: rank_fn(F.sum("_size").over(group_window))
                for name, rank_fn in ranks.items()
            }
        )
        .filter(
            reduce(
                or_, (contains_rank(name, F.col("_reached"), "_size") for name in ranks)
            )
        )
    )
    bucket_running_count = F.sum(count).over(
        Window.partitionBy(*keys, "_band").orderBy(value)
    )
    return (
        bucketed.join(target_buckets, [*keys, "_band"])
        .withColumn(
            "_reached", F.col("_reached") - F.col("_size") + bucket_running_count
        )
        .groupBy(*keys)
        .agg(
            *(
                F.max(
                    F.when(contains_rank(name, F.col("_reached"), count), F.col(value))
                ).alias(name)
                for name in ranks
            )
        )
    )
