"""Session-level and visit-level summaries and their distributions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickloom.functions.actions import (
    has_session,
    is_click,
    is_order,
    is_payment,
    is_search,
)
from clickloom.functions.times import MINUTE, slot, from_epoch_seconds
from clickloom.operators.actions import get_session_actions, with_event_time
from clickloom.operators.ordered import sessionize
from clickloom.operators.sessions import session_spans
from clickloom.sources.schemas import ACTIONS
from clickloom.sources.tables import read_table, overwrite_table
from clickloom.workspace import materialize, resolve_output_path

# Inclusive lower bounds of the histogram bands for session duration and action count.
SECOND_BANDS = (0, 10, 30, 60, 180, 600, 1800)
ACTION_BANDS = (1, 2, 4, 7, 10, 30, 60)


def session_summary(
    spark: SparkSession, source: str, *, destination: str | None = None
) -> DataFrame:
    """Rebuild the session table with time spans, entry and exit pages and action counts by type."""
    actions = get_session_actions(read_table(spark, source, ACTIONS))
    count_conditions = {
        "click_count": is_click(),
        "order_count": is_order(),
        "pay_count": is_payment(),
        "search_count": is_search(),
    }
    distinct_counts = (
        F.count_distinct("user_id").alias("user_count"),
        F.count_distinct("page_id").alias("page_count"),
    )
    sessions = session_spans(actions, *distinct_counts, **count_conditions).select(
        "session_id",
        from_epoch_seconds("first_second").alias("started_at"),
        from_epoch_seconds("last_second").alias("ended_at"),
        "duration_seconds",
        "action_count",
        *count_conditions,
        "user_count",
        "page_count",
        "entry_page",
        "exit_page",
    )
    return overwrite_table(
        sessions, resolve_output_path(spark, destination, "sessions")
    )


def _band(measure: str, value: str, lower_bounds: Sequence[int]) -> Column:
    band_start = F.greatest(
        *(F.when(F.col(value) >= bound, bound) for bound in lower_bounds)
    )
    return F.struct(F.lit(measure).alias("measure"), band_start.alias("band_start"))


def session_length_mix(spark: SparkSession, source: str) -> DataFrame:
    """Build session duration and action count histograms, with counts of sessions with orders."""
    sessions = session_spans(
        get_session_actions(read_table(spark, source, ACTIONS)), orders=is_order()
    )
    bands = F.array(
        _band("seconds", "duration_seconds", SECOND_BANDS),
        _band("actions", "action_count", ACTION_BANDS),
    )
    share = F.col("session_count") / F.sum("session_count").over(
        Window.partitionBy("measure")
    )
    return (
        sessions.select("orders", F.inline(bands))
        .groupBy("measure", "band_start")
        .agg(
            F.count("*").alias("session_count"),
            F.count_if(F.col("orders") > 0).alias("ordering_sessions"),
        )
        .select(
            "measure",
            "band_start",
            "session_count",
            share.alias("session_share"),
            "ordering_sessions",
        )
    )


def session_duration_quantiles_approx(
    spark: SparkSession, source: str, *, accuracy: int = 10_000
) -> DataFrame:
    """Estimate p50/p90/p99 session duration per entry page, with relative rank error 1/accuracy."""
    percentiles = (50, 90, 99)
    probabilities = [p / 100 for p in percentiles]
    quantiles = F.percentile_approx("duration_seconds", probabilities, accuracy)
    return (
        session_spans(get_session_actions(read_table(spark, source, ACTIONS)))
        .groupBy("entry_page")
        .agg(
            F.count("*").alias("session_count"),
            *(quantiles[i].alias(f"p{p}_seconds") for i, p in enumerate(percentiles)),
        )
    )


def visits_by_inactivity(
    spark: SparkSession, source: str, *, gap_seconds: int = 30 * MINUTE
) -> DataFrame:
    """Sessionize user actions into visits by inactivity gap, for when session ids are unusable."""
    session_id = F.when(has_session(), F.col("session_id"))

    def aggregate_spans(
        df: DataFrame, *keys: str, extra_aggs: Sequence[Column] = ()
    ) -> DataFrame:
        return df.groupBy("user_id", *keys).agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("action_count").alias("action_count"),
            *extra_aggs,
        )

    actions = with_event_time(read_table(spark, source, ACTIONS)).select(
        "user_id",
        slot("second", gap_seconds).alias("slot"),
        session_id.alias("session"),
        F.col("second").alias("first"),
        F.col("second").alias("last"),
        F.lit(1).alias("action_count"),
    )
    partial_spans = materialize(aggregate_spans(actions, "slot", "session"))
    sessionized = sessionize(
        aggregate_spans(partial_spans, "slot"),
        ["user_id"],
        "first",
        "last",
        gap_seconds,
        "visit_number",
    )
    visits = aggregate_spans(
        partial_spans.join(
            sessionized.select("user_id", "slot", "visit_number"), ["user_id", "slot"]
        ),
        "visit_number",
        extra_aggs=[F.count_distinct("session").alias("session_count")],
    )
    return visits.select(
        "user_id",
        "visit_number",
        from_epoch_seconds("first").alias("started_at"),
        from_epoch_seconds("last").alias("ended_at"),
        "action_count",
        "session_count",
    )
