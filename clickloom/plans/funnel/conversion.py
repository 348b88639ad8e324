"""Page-to-page conversion rates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.defaults import MAIN_FUNNEL, REPORT_END, REPORT_START
from clickloom.functions.labels import page_flow_label
from clickloom.operators.actions import filter_by_period
from clickloom.operators.hops import (
    conversion_rates,
    count_hops,
    departures,
    funnel_conversion,
    session_steps,
)
from clickloom.operators.periods import PeriodSpans
from clickloom.sources.conditions import read_conditions
from clickloom.sources.reports import append_report
from clickloom.sources.schemas import ACTIONS
from clickloom.sources.tables import read_table


def page_flow_conversion(
    spark: SparkSession,
    source: str,
    *,
    start: str | None = REPORT_START,
    end: str | None = REPORT_END,
    funnel: Sequence[int] = MAIN_FUNNEL,
    destination: str | None = None,
    table: str = "page_flow_conversion",
    task_id: str | None = None,
    jdbc_options: dict[str, str] | None = None,
) -> DataFrame:
    """Report the share of each funnel page's visits that go directly to the next funnel page.

    The period filter runs before transitions are built, so it may truncate a session. Steps with no
    transitions are omitted. Rows are appended to ``table`` at ``destination`` (a path or JDBC URL).
    """
    actions = filter_by_period(read_table(spark, source, ACTIONS), start, end)
    report = funnel_conversion(actions, funnel).select("page_flow", "conversion_rate")
    return append_report(report, table, destination, task_id, jdbc_options)


def funnel_page_visits(
    spark: SparkSession,
    source: str,
    *,
    start: str | None = REPORT_START,
    end: str | None = REPORT_END,
    funnel: Sequence[int] = MAIN_FUNNEL,
) -> DataFrame:
    """Count a period's actions on each funnel page (the conversion rate denominators)."""
    actions = filter_by_period(read_table(spark, source, ACTIONS), start, end)
    funnel_actions = actions.filter(F.col("page_id").isin(list(funnel)))
    return funnel_actions.groupBy("page_id").agg(F.count("*").alias("visit_count"))


def page_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Compute the count and conversion rate of every page transition, for use with any funnel."""
    actions = read_table(spark, source, ACTIONS).filter(
        F.col("action_time").isNotNull()
    )
    return conversion_rates(count_hops(departures(session_steps(actions))))


def page_flow_by_condition(
    spark: SparkSession, source: str, *, destination: str | None = None
) -> DataFrame:
    """Compute page conversion rates for the period and funnel of every saved condition at once.

    A period covers a contiguous part of each session, so sessions are sorted only once and each
    period selects the transitions that start and end within it. Conditions whose parameters or
    funnel can't be parsed are listed in ``<destination>/skipped_conditions``.
    """
    spans = PeriodSpans(read_conditions(spark, source, destination, needs_funnel=True))
    transitions = departures(session_steps(read_table(spark, source, ACTIONS)))
    span_transitions = spans.locate(
        spans.locate(transitions, "from_time", "from_span"), "to_time", "to_span"
    )
    counts = span_transitions.groupBy(
        "from_page", "from_span", "to_page", "to_span"
    ).agg(F.sum("hop_count").alias("departures"))

    funnel_steps = (
        spans.ranges()
        .select("*", F.posexplode("funnel").alias("position", "from_page"))
        .withColumn("wanted_page", F.get("funnel", F.col("position") + 1))
        .select("condition_id", "first_span", "last_span", "from_page", "wanted_page")
        .dropna()
        .distinct()
    )
    is_conversion = (F.col("to_page") == F.col("wanted_page")) & (
        F.col("to_span") <= F.col("last_span")
    )
    return (
        counts.join(funnel_steps, "from_page")
        .filter(F.col("from_span").between(F.col("first_span"), F.col("last_span")))
        .groupBy("condition_id", "from_page", "wanted_page")
        .agg(
            F.sum(F.when(is_conversion, F.col("departures"))).alias("hop_count"),
            F.sum("departures").alias("visit_count"),
        )
        .filter(F.col("hop_count") > 0)
        .withColumnRenamed("wanted_page", "to_page")
        .select(
            "condition_id",
            page_flow_label().alias("page_flow"),
            "hop_count",
            "visit_count",
        )
        .withColumn("conversion_rate", F.col("hop_count") / F.col("visit_count"))
    )
