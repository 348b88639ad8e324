"""Standard reports on a period's top categories and their top sessions by clicks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.defaults import REPORT_END, REPORT_START
from clickloom.operators.actions import filter_by_period
from clickloom.operators.categories import (
    top_sessions_by_clicks,
    get_category_clicks,
    count_category_actions,
    hottest,
    hottest_per_group,
    roll_up_category_counts,
    count_session_clicks,
    top_sessions_for_top_categories,
)
from clickloom.operators.periods import PeriodSpans
from clickloom.sources.conditions import read_conditions
from clickloom.sources.reports import append_report
from clickloom.sources.schemas import ACTIONS
from clickloom.sources.tables import read_table
from clickloom.workspace import materialize


def top_categories(
    spark: SparkSession,
    source: str,
    *,
    start: str | None = REPORT_START,
    end: str | None = REPORT_END,
    limit: int = 10,
    destination: str | None = None,
    table: str = "category_top10",
    task_id: str | None = None,
    jdbc_options: dict[str, str] | None = None,
) -> DataFrame:
    """Report a period's top categories, ranked by clicks, then orders, then payments.

    Rows are appended to ``table`` at ``destination`` (a directory or JDBC URL) under one task ID.
    """
    actions = filter_by_period(read_table(spark, source, ACTIONS), start, end)
    report = hottest(count_category_actions(actions), limit)
    return append_report(report, table, destination, task_id, jdbc_options)


def top_category_sessions(
    spark: SparkSession,
    source: str,
    *,
    start: str | None = REPORT_START,
    end: str | None = REPORT_END,
    category_limit: int = 10,
    session_limit: int = 10,
    destination: str | None = None,
    table: str = "category_top10_session_count",
    task_id: str | None = None,
    jdbc_options: dict[str, str] | None = None,
) -> DataFrame:
    """Report the sessions with the most clicks in each of a period's top categories.

    Rows are appended to ``table`` at ``destination`` (a directory or JDBC URL) under one task ID.
    """
    actions = filter_by_period(read_table(spark, source, ACTIONS), start, end)
    report = top_sessions_for_top_categories(actions, category_limit, session_limit)
    return append_report(report, table, destination, task_id, jdbc_options)


def category_totals(
    spark: SparkSession,
    source: str,
    *,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Count clicks, orders and payments for every category, including those outside the top N."""
    return count_category_actions(
        filter_by_period(read_table(spark, source, ACTIONS), start, end)
    )


def session_category_clicks(
    spark: SparkSession,
    source: str,
    *,
    start: str | None = None,
    end: str | None = None,
) -> DataFrame:
    """Count clicks per session and category, including those outside the top N."""
    actions = filter_by_period(read_table(spark, source, ACTIONS), start, end)
    return count_session_clicks(get_category_clicks(actions))


def _top_categories_by_condition(
    span_actions: DataFrame, coverage: DataFrame, limit: int
) -> DataFrame:
    counts = roll_up_category_counts(
        count_category_actions(span_actions, "span").join(coverage, "span"),
        "condition_id",
    )
    return hottest_per_group(counts, ["condition_id"], limit)


def top_categories_by_condition(
    spark: SparkSession, source: str, *, limit: int = 10, destination: str | None = None
) -> DataFrame:
    """Rank the top categories for each saved condition's period in a single pass.

    Conditions that can't be parsed are listed in ``<destination>/skipped_conditions``.
    """
    spans = PeriodSpans(read_conditions(spark, source, destination))
    span_actions = spans.locate(read_table(spark, source, ACTIONS))
    return _top_categories_by_condition(span_actions, spans.coverage(), limit)


def top_sessions_by_condition(
    spark: SparkSession,
    source: str,
    *,
    category_limit: int = 10,
    session_limit: int = 10,
    destination: str | None = None,
) -> DataFrame:
    """Find the top sessions by clicks in each top category, for all saved conditions at once.

    Conditions that can't be parsed are listed in ``<destination>/skipped_conditions``.
    """
    spans = PeriodSpans(read_conditions(spark, source, destination))
    span_actions = spans.locate(read_table(spark, source, ACTIONS))
    coverage = spans.coverage()
    ranked_categories = _top_categories_by_condition(
        span_actions, coverage, category_limit
    )
    category_spans = materialize(
        ranked_categories.select("condition_id", "category_id").join(
            coverage, "condition_id"
        )
    )
    clicks = get_category_clicks(span_actions).join(
        category_spans, ["span", "category_id"], "left_semi"
    )
    counts = (
        count_session_clicks(clicks, "span")
        .join(category_spans, ["span", "category_id"])
        .groupBy("condition_id", "category_id", "session_id")
        .agg(F.sum("click_count").alias("click_count"))
    )
    return top_sessions_by_clicks(
        counts, ["condition_id", "category_id"], session_limit
    )
