"""Joins that keep partitions balanced when the join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.times import slot
from clickloom.operators.ordered import with_running_aggregate
from clickloom.workspace import materialize

# Keys with more rows than this are considered hot and worth salting.
HOT_ROWS = 100_000

# Maximum number of keys to salt. Any remaining key accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1_000

# Minimum salt count, because a cluster that is still acquiring executors reports few cores.
_MIN_SALTS = 64


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], more_than: int | None = None
) -> list[int]:
    """Return hashes of the most frequent values of ``keys``, for use with ``salted_join``."""
    key_counts = df.groupBy(F.xxhash64(*keys).alias("key_hash")).count()
    hot_keys = key_counts.filter(
        F.col("count") > (HOT_ROWS if more_than is None else more_than)
    )
    return [
        row.key_hash
        for row in hot_keys.orderBy(F.desc("count")).limit(MAX_HOT_KEYS).collect()
    ]


def is_broadcast_size(table: DataFrame) -> bool:
    """Return whether the estimated size of ``table`` is within Spark's auto-broadcast threshold."""
    threshold = table.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    hot: Sequence[int] | None = None,
    salt_by: Sequence[str] = (),
) -> DataFrame:
    """Run an inner, left or anti join, salting the hot keys of ``df`` to spread them across tasks.

    Matching rows of ``table`` are replicated once per salt value; other keys are not replicated.
    The salt is a hash of the ``salt_by`` columns (all columns by default), so task retries are
    deterministic. Rows that are equal in those columns get the same salt: aggregate them first, or
    salt by a unique row id. If ``hot`` is omitted, hot keys are detected from ``df``, unless
    ``table`` is small enough to broadcast, in which case ``df`` is not shuffled.
    """
    if hot is None and not is_broadcast_size(table):
        hot = find_hot_keys(df, keys)
    if not hot:
        return df.join(table, list(keys), how)
    num_salts = max(_MIN_SALTS, 4 * df.sparkSession.sparkContext.defaultParallelism)
    salts_per_key = F.when(F.xxhash64(*keys).isin(list(hot)), num_salts).otherwise(1)
    salt = F.pmod(F.xxhash64(*(salt_by or df.columns)), salts_per_key)
    salted = df.withColumn("_salt", salt.cast("int"))
    replicated = table.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), salts_per_key - 1))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def with_follow_up(
    events: DataFrame,
    follow_ups: DataFrame,
    keys: Sequence[str],
    time_col: str,
    delay_range: tuple[int, int],
    name: str,
) -> DataFrame:
    """Flag events that have a follow-up with the same keys within ``delay_range``, inclusive.

    Time is bucketed into slots as wide as the range, so each range spans the end of one slot and
    the start of the next. Checking the last follow-up in the former and the first in the latter is
    enough, which replaces a range join with a many-to-one equi-join on keys and slot.
    """
    min_delay, max_delay = delay_range
    slot_width = max_delay - min_delay + 1
    slot_bounds = (
        follow_ups.select(
            *keys, time_col, F.explode(F.array(F.lit(0), F.lit(1))).alias("_ahead")
        )
        .groupBy(*keys, (slot(time_col, slot_width) - F.col("_ahead")).alias("_slot"))
        .agg(
            F.max(F.when(F.col("_ahead") == 0, F.col(time_col))).alias("_last_here"),
            F.min(F.when(F.col("_ahead") == 1, F.col(time_col))).alias("_first_next"),
        )
    )
    range_start = F.col(time_col) + min_delay
    range_end = F.col(time_col) + max_delay
    has_follow_up = (F.col("_last_here") >= range_start) | (
        F.col("_first_next") <= range_end
    )
    return (
        events.withColumn("_slot", slot(range_start, slot_width))
        .join(slot_bounds, [*keys, "_slot"], "left")
        .select(*events.columns, F.coalesce(has_follow_up, F.lit(False)).alias(name))
    )


def as_of_join(
    events: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tolerance: int,
    chunk_width: int,
) -> DataFrame:
    """Join each event to the latest fact with the same keys, from 0 to ``tolerance`` earlier.

    Ties on time are broken by the greatest value in the first non-key, non-time column. Unmatched
    events are dropped. Both sides are unioned and scanned in time order to avoid a range join.
    """
    value_cols = [name for name in facts.columns if name not in (*keys, time_col)]
    fact = F.struct(
        time_col, *(F.max_by(name, value_cols[0]).alias(name) for name in value_cols)
    )
    deduplicated_facts = facts.groupBy(*keys, time_col).agg(fact.alias("_fact"))
    df = with_running_aggregate(
        materialize(events).unionByName(deduplicated_facts, allowMissingColumns=True),
        keys,
        [time_col, F.col("_fact").isNull()],
        slot(time_col, chunk_width),
        _match=(F.max, F.col("_fact")),
    )
    match = F.col("_match")
    matched = df.filter(
        F.col("_fact").isNull() & (F.col(time_col) - match[time_col] <= tolerance)
    )
    return matched.select(
        *events.columns, *(match[name].alias(name) for name in value_cols)
    )
