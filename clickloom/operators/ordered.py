"""Window functions for groups that are too large for one task.

A standard window sorts each group in a single task, and the guest session or a bot may account for
a third of all rows. These operators split each group into chunks, such as hours, process the chunks
in parallel, and pass only a few rows per chunk through a window over the whole group. The results
are identical to those of a standard window.

Chunk expressions must be monotonically non-decreasing in the sort order.
"""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

_NUM_SALTS = 1024


def with_lead_lag(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    chunks: Sequence[Column],
    **specs: tuple[str, int],
) -> DataFrame:
    """Add ``lead`` and ``lag`` columns: ``next_page=("page_id", 1)`` adds the next row's page.

    Rows that tie on ``order_by`` must be identical. Duplicates share a chunk, so aggregate them
    into a count first. ``chunks`` lists zero or more chunk expressions, from fine to coarse. Each
    level resolves the interior rows of a chunk and passes only its boundary rows to the next.
    """
    radius = max(abs(offset) for _, offset in specs.values())

    def apply_window(pending: DataFrame, *chunk_cols: str) -> DataFrame:
        window = Window.partitionBy(*keys, *chunk_cols).orderBy(*order_by)
        # Wrap values in a struct to distinguish a null value from a neighbour not yet found.
        shifted = {
            name: F.coalesce(name, F.lead(F.struct(column), offset).over(window))
            for name, (column, offset) in specs.items()
        }
        at_end = [
            F.lead(F.lit(True), offset).over(window).isNull()
            for offset in (-radius, radius)
        ]
        return pending.withColumns({**shifted, "_near_end": at_end[0] | at_end[1]})

    pending = df.withColumns({name: F.lit(None) for name in specs})
    resolved = []
    for chunk in chunks:
        windowed = apply_window(pending.withColumn("_chunk", chunk), "_chunk").drop(
            "_chunk"
        )
        resolved.append(windowed.filter(~F.col("_near_end")))
        pending = windowed.filter("_near_end")
    result = reduce(DataFrame.unionByName, resolved, apply_window(pending)).drop(
        "_near_end"
    )
    return result.withColumns(
        {name: F.col(name)[column] for name, (column, _) in specs.items()}
    )


def with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    chunk: Column,
    **aggs: tuple[Callable[[str], Column], Column],
) -> DataFrame:
    """Add running aggregates: ``before=(F.sum, F.col("n"))`` adds the sum of all preceding rows.

    Supports ``F.sum``, ``F.min`` and ``F.max``. The result is null when there are no preceding
    rows. Each chunk is prefixed with a carry-over row holding the aggregate of all earlier chunks.
    """
    chunked = df.withColumns(
        {"_chunk": chunk, **{name: value for name, (_, value) in aggs.items()}}
    )

    def aggregate_preceding(window: WindowSpec) -> dict[str, Column]:
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        return {
            name: agg_fn(name).over(preceding) for name, (agg_fn, _) in aggs.items()
        }

    carry_over_rows = (
        chunked.groupBy(*keys, "_chunk")
        .agg(*(agg_fn(name).alias(name) for name, (agg_fn, _) in aggs.items()))
        .withColumns(aggregate_preceding(Window.partitionBy(*keys).orderBy("_chunk")))
        .dropna(how="all", subset=list(aggs))
        .withColumn("_carried", F.lit(True))
    )
    by_chunk = Window.partitionBy(*keys, "_chunk").orderBy(
        F.asc_nulls_last("_carried"), *order_by
    )
    return (
        chunked.unionByName(carry_over_rows, allowMissingColumns=True)
        .withColumns(aggregate_preceding(by_chunk))
        .filter(F.col("_carried").isNull())
        .drop("_chunk", "_carried")
    )


def sessionize(
    df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap: int,
    output_col: str,
) -> DataFrame:
    """Number each group's sessions from 1, starting a new one after a gap longer than ``max_gap``.

    ``df`` holds intervals of continuous activity from ``start_col`` to ``end_col``, which may
    overlap. Pre-aggregate raw events into one interval per slot of width ``max_gap``: no gap within
    a slot can exceed it, and group size then depends on the log's time range, not its volume.
    """
    window = Window.partitionBy(*keys).orderBy(start_col, end_col)
    prev_max_end = F.max(end_col).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new = F.when(F.col(start_col) - prev_max_end <= max_gap, 0).otherwise(1)
    return df.withColumn(output_col, is_new).withColumn(
        output_col, F.sum(output_col).over(window)
    )


def salt(*columns: str) -> Column:
    """Return a salt hashed from ``columns``, for use as the chunk in ``with_group_aggregate``."""
    return F.pmod(F.xxhash64(*columns), F.lit(_NUM_SALTS))


def with_group_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    chunk: Column,
    **aggs: tuple[Callable[[str], Column], Column],
) -> DataFrame:
    """Add group-level aggregates: ``first=(F.min, F.col("t"))`` adds the group minimum to each row.

    Supports ``F.sum``, ``F.min`` and ``F.max``. Here ``chunk`` may be any salt, but both it and the
    keys must be non-null. Aggregates are joined back on keys and chunk to avoid a skewed join.
    """
    chunked = df.withColumn("_chunk", chunk)
    window = Window.partitionBy(*keys)
    aggregated = (
        chunked.groupBy(*keys, "_chunk")
        .agg(*(agg_fn(value).alias(name) for name, (agg_fn, value) in aggs.items()))
        .withColumns(
            {name: agg_fn(name).over(window) for name, (agg_fn, _) in aggs.items()}
        )
    )
    return chunked.join(aggregated, [*keys, "_chunk"]).drop("_chunk")
