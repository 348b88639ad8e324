"""Page transitions (hops) within sessions, and funnel conversion rates.

Rows in a session are ordered by the ``action_time`` string, then by page. Null ids count as one
session. Hops are computed before pages are filtered, so the path 1, 9, 2 has no hop from 1 to 2.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.functions.labels import page_flow_label
from clickloom.operators.ordered import with_lead_lag

STEP_KEYS = ("session_id", "action_time", "page_id")


def action_hour_prefix() -> Column:
    """Return the ``yyyy-MM-dd HH`` prefix of ``action_time``, an ordered chunk key for sessions."""
    return F.substring("action_time", 1, len("yyyy-MM-dd HH"))


def session_steps(actions: DataFrame) -> DataFrame:
    """Deduplicate actions by session, time and page, storing the row count in ``copies``."""
    return actions.groupBy(*STEP_KEYS).agg(F.count("*").alias("copies"))


def departures(steps: DataFrame, *keys: str, within_hours: bool = False) -> DataFrame:
    """Return each row's outgoing hop as ``(from_page, from_time, to_page, to_time, hop_count)``.

    Every visit has exactly one outgoing hop, so a page's hop counts sum to its visit count. The
    last row of a session has a null ``to_page``. ``keys`` are additional session key columns.
    With ``within_hours``, the last row of every hour has a null ``to_page``, for callers that track
    the hour boundaries and link across them separately.
    """
    partition_keys = [*keys, "session_id"]
    chunks = [action_hour_prefix()]
    if within_hours:
        # Derive the hour after the shuffle to avoid shuffling an extra column. These rows compress
        # well, so coalescing partitions by byte size would give one task too many rows to sort.
        num_partitions = int(
            steps.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        by_hour = steps.repartition(
            num_partitions, *partition_keys, action_hour_prefix()
        )
        steps = by_hour.withColumn("_hour", action_hour_prefix())
        partition_keys = [*partition_keys, "_hour"]
        chunks = []
    steps_with_next = with_lead_lag(
        steps,
        partition_keys,
        ["action_time", "page_id", "copies"],
        chunks,
        next_page=("page_id", 1),
        next_time=("action_time", 1),
    )

    def build_hop(page: str, time: str, count: Column) -> Column:
        return F.struct(
            F.col(page).alias("to_page"),
            F.col(time).alias("to_time"),
            count.alias("hop_count"),
        )

    self_hop = build_hop("page_id", "action_time", F.col("copies") - 1)
    next_hop = build_hop("next_page", "next_time", F.lit(1))
    return steps_with_next.select(
        *keys,
        F.col("page_id").alias("from_page"),
        F.col("action_time").alias("from_time"),
        F.inline(F.array(self_hop, next_hop)),
    ).filter(F.col("hop_count") > 0)


def count_hops(hops: DataFrame) -> DataFrame:
    """Sum ``hop_count`` by ``from_page`` and ``to_page``."""
    return hops.groupBy("from_page", "to_page").agg(
        F.sum("hop_count").alias("hop_count")
    )


def conversion_rates(hop_counts: DataFrame) -> DataFrame:
    """Add the source page's ``visit_count`` and the ``conversion_rate``, then drop exit hops."""
    visit_count = F.sum("hop_count").over(Window.partitionBy("from_page"))
    return (
        hop_counts.withColumn("visit_count", visit_count)
        .filter(F.col("to_page").isNotNull() & (F.col("hop_count") > 0))
        .withColumn("conversion_rate", F.col("hop_count") / F.col("visit_count"))
    )


def filter_funnel_hops(rates: DataFrame, funnel: Sequence[int]) -> DataFrame:
    """Return each hop between adjacent pages of ``funnel`` once, labelled with ``page_flow``."""
    funnel_labels = [
        f"{from_page}-{to_page}" for from_page, to_page in pairwise(funnel)
    ]
    labelled = rates.select(page_flow_label().alias("page_flow"), "*").drop(
        "from_page", "to_page"
    )
    return labelled.filter(F.col("page_flow").isin(funnel_labels))


def funnel_conversion(actions: DataFrame, funnel: Sequence[int]) -> DataFrame:
    """Compute the conversion rate of each ``funnel`` step that occurs in at least one session."""
    hops = departures(session_steps(actions)).filter(
        F.col("from_page").isin(list(funnel))
    )
    return filter_funnel_hops(conversion_rates(count_hops(hops)), funnel)
