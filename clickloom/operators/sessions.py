"""Session-level aggregations over the output of ``actions.get_session_actions``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.times import HOUR, slot


def session_hour() -> Column:
    """Return the hourly bucket used to distribute a session across tasks."""
    return slot("second", HOUR)


def page_visits(actions: DataFrame, *extra_keys: Column) -> DataFrame:
    """Count actions per session, second, page and ``extra_keys`` as ``copies``."""
    grouped = actions.groupBy("session_id", "second", "page_id", *extra_keys)
    return grouped.agg(F.count("*").alias("copies"))


def session_spans(
    actions: DataFrame, *extra_aggs: Column, **count_conditions: Column
) -> DataFrame:
    """Aggregate each session's time span, entry and exit pages, action counts and ``extra_aggs``."""
    return (
        actions.groupBy("session_id")
        .agg(
            F.min("second").alias("first_second"),
            F.max("second").alias("last_second"),
            F.count("*").alias("action_count"),
            F.min(F.struct("second", "page_id"))["page_id"].alias("entry_page"),
            F.max(F.struct("second", "page_id"))["page_id"].alias("exit_page"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
            *extra_aggs,
        )
        .withColumn("duration_seconds", F.col("last_second") - F.col("first_second"))
    )
