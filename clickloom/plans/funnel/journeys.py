"""Session journey analysis. Rows are ordered by time, then by page."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.defaults import MAIN_FUNNEL
from clickloom.operators.actions import get_session_actions
from clickloom.operators.ordered import with_lead_lag
from clickloom.operators.quantiles import values_at_ranks
from clickloom.operators.sequences import (
    frequent_subsequences,
    funnel_depths,
    min_support_count,
    compact_session_sequences,
)
from clickloom.operators.sessions import page_visits, session_hour
from clickloom.sources.schemas import ACTIONS
from clickloom.sources.tables import read_table
from clickloom.workspace import materialize


def _read_visits(spark: SparkSession, source: str) -> DataFrame:
    return page_visits(get_session_actions(read_table(spark, source, ACTIONS)))


def funnel_ordered_reach(
    spark: SparkSession, source: str, *, funnel: Sequence[int] = MAIN_FUNNEL
) -> DataFrame:
    """Count the sessions that reach each funnel step in order, allowing other pages in between."""
    if not funnel:
        raise ValueError("A funnel needs at least one page.")
    steps = range(1, len(funnel) + 1)
    step_counts = funnel_depths(_read_visits(spark, source), funnel).agg(
        F.array(*(F.count_if(F.col("depth") >= step) for step in steps)).alias("counts")
    )
    position = F.col("position")
    return step_counts.select(
        "counts", F.posexplode("counts").alias("position", "sessions")
    ).select(
        (position + 1).alias("step"),
        F.get(F.lit(list(funnel)), position).cast("long").alias("page_id"),
        F.col("sessions").alias("session_count"),
        F.try_divide("sessions", F.get("counts", position - 1)).alias("step_rate"),
    )


def page_engagement(spark: SparkSession, source: str) -> DataFrame:
    """Compute visit, entry, exit and bounce counts and the median dwell time for each page.

    Dwell time is the time until the next row in the session; the median is exact.
    """
    visits = with_lead_lag(
        _read_visits(spark, source),
        ["session_id"],
        ["second", "page_id"],
        [session_hour()],
        before=("second", -1),
        after=("second", 1),
    )
    is_entry = F.col("before").isNull()
    is_exit = F.col("after").isNull()
    copies = F.col("copies")

    def dwell_struct(
        dwell: Column, row_count: Column, entry: Column, bounce: Column
    ) -> Column:
        return F.struct(
            dwell.alias("dwell"),
            row_count.alias("rows"),
            entry.alias("entry"),
            bounce.alias("bounce"),
        )

    is_bounce = is_entry & is_exit & (copies == 1)
    last_copy = dwell_struct(
        F.col("after") - F.col("second"), F.lit(1), is_entry, is_bounce
    )
    other_copies = dwell_struct(F.lit(0), copies - 1, F.lit(False), F.lit(False))
    dwell_histogram = materialize(
        visits.select("page_id", F.inline(F.array(last_copy, other_copies)))
        .filter(F.col("rows") > 0)
        .groupBy("page_id", "dwell")
        .agg(
            F.sum("rows").alias("rows"),
            F.count_if("entry").alias("entries"),
            F.count_if("bounce").alias("bounces"),
        )
    )
    counts = dwell_histogram.groupBy("page_id").agg(
        F.sum("rows").alias("visit_count"),
        F.sum("entries").alias("entry_count"),
        F.sum(F.when(F.col("dwell").isNull(), F.col("rows")).otherwise(0)).alias(
            "exit_count"
        ),
        F.sum("bounces").alias("bounce_count"),
    )
    median_bounds = values_at_ranks(
        dwell_histogram.filter(F.col("dwell").isNotNull()),
        ["page_id"],
        "dwell",
        "rows",
        lower=lambda total: F.shiftright(total + 1, 1),
        upper=lambda total: F.shiftright(total, 1) + 1,
    )
    median = ((F.col("lower") + F.col("upper")) / 2).alias("median_dwell_seconds")
    return counts.join(median_bounds.select("page_id", median), "page_id", "left")


def frequent_page_sequences(
    spark: SparkSession,
    source: str,
    *,
    min_share: float = 0.02,
    min_sessions: int = 5,
    max_pages: int = 4,
) -> DataFrame:
    """Mine frequent page subsequences (not necessarily contiguous) as candidate funnels."""
    visits = materialize(_read_visits(spark, source))
    total_sessions = visits.select("session_id").distinct().count()
    min_count = min_support_count(total_sessions, min_share, min_sessions)
    page_support = visits.groupBy("page_id").agg(
        F.count_distinct("session_id").alias("sessions")
    )
    frequent_pages = materialize(page_support.filter(F.col("sessions") >= min_count))
    sequences = compact_session_sequences(
        visits.join(frequent_pages, "page_id", "left_semi"), max_pages
    )
    return (
        frequent_subsequences(sequences, min_count, max_pages)
        .filter(F.size("pattern") > 1)
        .select(
            F.array_join(F.col("pattern").cast("array<string>"), "-").alias("pages"),
            F.size("pattern").alias("page_count"),
            F.col("frequency").alias("session_count"),
            (F.col("frequency") / total_sessions).alias("support"),
        )
    )
