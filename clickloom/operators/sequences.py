"""Funnel matching and frequent subsequence mining over sessions."""

from collections.abc import Sequence
from fractions import Fraction
from functools import reduce
from itertools import count, takewhile
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.times import HOUR, slot
from clickloom.operators.joins import salted_join
from clickloom.workspace import materialize, materialize_with_metrics

# Sessions with more visits than this are pruned before being collected into an array.
LONG_SESSION_THRESHOLD = 128

# Number of a session's pruned time buckets that are merged and pruned again at each level.
FAN_IN = 16

_ORDER_COLUMNS = ("second", "page_id")


def funnel_depths(visits: DataFrame, funnel: Sequence[int]) -> DataFrame:
    """Return each session's ``depth``: the ``funnel`` steps it completes in order, allowing gaps.

    ``visits`` has one row per session, ``second`` and page, with the row count in ``copies``. Each
    hour of a session is independently reduced to a transition table from entry depth to exit
    depth, so the per-session aggregation only has to compose one small table per hour.
    """
    num_steps = len(funnel)
    funnel_pages = F.array(*(F.lit(page).cast("long") for page in funnel))
    max_repeats = max(map(list(funnel).count, funnel))
    repeats = F.least("copies", F.lit(max_repeats)).cast("int")

    def advance_depth(depth: Column, page: Column) -> Column:
        return F.when(F.get(funnel_pages, depth) == page, depth + 1).otherwise(depth)

    # An hour contains at most 3600 visits per funnel step, regardless of session activity.
    hourly_paths = (
        visits.filter(F.col("page_id").isin(list(funnel)))
        .groupBy("session_id", slot("second", HOUR).alias("hour"))
        .agg(
            F.flatten(
                F.collect_list(F.array_repeat(F.struct(*_ORDER_COLUMNS), repeats))
            ).alias("path")
        )
        .withColumn("path", F.sort_array("path")["page_id"])
    )
    exit_depths = F.aggregate(
        "path",
        F.sequence(F.lit(0), F.lit(num_steps)).cast("array<int>"),
        lambda depths, page: F.transform(
            depths, lambda depth: advance_depth(depth, page)
        ),
    )
    final_depth = F.aggregate(
        "hours", F.lit(0), lambda depth, hour: F.get(hour["exits"], depth)
    )
    return (
        hourly_paths.select(
            "session_id", F.struct("hour", exit_depths.alias("exits")).alias("summary")
        )
        .groupBy("session_id")
        .agg(F.sort_array(F.collect_list("summary")).alias("hours"))
        .select("session_id", final_depth.alias("depth"))
    )


def _prune_redundant_rows(
    df: DataFrame, keys: Sequence[str], max_length: int
) -> DataFrame:
    """Drop rows that are not needed to preserve subsequences of up to ``max_length`` pages.

    Any subsequence that occurs can be found by greedily matching the next row with the required
    page. A row can be the k-th match only if a possible (k-1)-th match is at or after the previous
    occurrence of the same page.
    """
    order_window = Window.partitionBy(*keys).orderBy(*_ORDER_COLUMNS)
    page_window = Window.partitionBy(*keys, "page_id").orderBy("_position")
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_position")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = (
        df.withColumn("_position", F.row_number().over(order_window))
        .withColumn("_previous", F.lag("_position", 1, 0).over(page_window))
        .withColumn("_needed", F.col("_previous") == 0)
    )
    for _ in range(max_length - 1):
        last_needed_position = F.max(F.when(F.col("_needed"), F.col("_position"))).over(
            preceding_window
        )
        is_reachable = last_needed_position >= F.col("_previous")
        flagged = flagged.withColumn("_needed", F.col("_needed") | is_reachable)
    return flagged.filter("_needed").select(*df.columns)


def time_bucket_widths(span_seconds: int) -> list[int]:
    """Return bucket widths below ``span_seconds``, growing from an hour by factors of ``FAN_IN``."""
    widths = (HOUR * FAN_IN**level for level in count())
    return list(takewhile(lambda width: width < span_seconds, widths))


def compact_session_sequences(visits: DataFrame, max_length: int) -> DataFrame:
    """Build a page array ``items`` per session, preserving subsequences up to ``max_length`` pages.

    Long sessions are pruned to a size that depends on their number of distinct pages rather than
    their length. Pruning runs per hour and then over progressively wider time buckets, so a task
    merges only about ``FAN_IN`` pruned buckets of a session, regardless of its duration.
    """
    span = (F.max("second") - F.min("second")).alias("span")
    session_sizes = visits.groupBy("session_id").agg(F.count("*").alias("count"), span)
    long_sessions, metrics = materialize_with_metrics(
        session_sizes.filter(F.col("count") > LONG_SESSION_THRESHOLD),
        span=F.coalesce(F.max("span"), F.lit(0)),
    )

    def explode_visits(join_type: str) -> DataFrame:
        repeated_pages = F.array_repeat(
            "page_id", F.least("copies", F.lit(max_length)).cast("int")
        )
        selected_visits = salted_join(visits, long_sessions, ["session_id"], join_type)
        return selected_visits.select(
            "session_id", "second", F.explode(repeated_pages).alias("page_id")
        )

    pruned = explode_visits("inner")
    for width in time_bucket_widths(metrics["span"]):
        bucketed = pruned.withColumn("stretch", slot("second", width))
        pruned = _prune_redundant_rows(
            bucketed, ["session_id", "stretch"], max_length
        ).drop("stretch")
    compacted = explode_visits("left_anti").unionByName(
        _prune_redundant_rows(pruned, ["session_id"], max_length)
    )
    path = F.sort_array(F.collect_list(F.struct(*_ORDER_COLUMNS)))["page_id"]
    return compacted.groupBy("session_id").agg(path.alias("items"))


def min_support_count(total: int, min_support: float, min_count: int) -> int:
    """Return ``min_support * total`` rounded up, with a lower bound of ``min_count``."""
    return max(min_count, ceil(Fraction(str(min_support)) * total))


def frequent_subsequences(
    sequences: DataFrame, min_count: int, max_length: int
) -> DataFrame:
    """Find each ordered ``pattern`` of up to ``max_length`` items in at least ``min_count`` sequences.

    Gaps are allowed, and ``frequency`` counts each sequence once. Patterns grow by one item per
    pass, as in PrefixSpan (Pei et al., 2001): only frequent patterns are extended, and only with
    items after their first occurrence. For sorted sets, this yields the frequent itemsets.
    """
    weighted_sequences = sequences.groupBy(F.col("items").alias("tail")).agg(
        F.count("*").alias("weight")
    )
    # Sequences are small but expensive to extend, so repartition them across all cores.
    num_partitions = sequences.sparkSession.sparkContext.defaultParallelism
    suffixes = materialize(weighted_sequences.repartition(num_partitions)).withColumn(
        "prefix", F.lit(0)
    )
    levels: list[DataFrame] = []
    for _ in range(max_length):
        if levels:
            suffixes = materialize(suffixes.filter(F.size("tail") > 0))
        candidates = suffixes.withColumn("item", F.explode(F.array_distinct("tail")))
        counts = candidates.groupBy("prefix", "item").agg(
            F.sum("weight").alias("frequency")
        )
        frequent = counts.filter(F.col("frequency") >= min_count).withColumn(
            "pattern", F.array("item")
        )
        if levels:
            prefixes = levels[-1].select(
                F.col("id").alias("prefix"), F.col("pattern").alias("head")
            )
            with_prefix = frequent.join(prefixes, "prefix")
            frequent = with_prefix.withColumn(
                "pattern", F.concat("head", "pattern")
            ).drop("head")
        levels.append(
            materialize(frequent.withColumn("id", F.monotonically_increasing_id()))
        )

        suffix_start = F.array_position("tail", F.col("item")).cast("int") + 1
        suffixes = salted_join(candidates, levels[-1], ["prefix", "item"]).select(
            F.col("id").alias("prefix"),
            F.slice("tail", suffix_start, F.size("tail")).alias("tail"),
            "weight",
        )
    return reduce(DataFrame.unionByName, levels).select("pattern", "frequency")
