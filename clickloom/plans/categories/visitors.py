"""Distinct visitors per category."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.actions import is_click
from clickloom.operators.actions import with_event_time
from clickloom.operators.sketches import (
    estimate_distinct_users,
    upsert_sketches,
    user_sketches,
)
from clickloom.sources.schemas import ACTIONS
from clickloom.sources.tables import read_table
from clickloom.workspace import resolve_output_path


def category_visitors_7d_approx(
    spark: SparkSession,
    source: str,
    *,
    days: int = 7,
    destination: str | None = None,
    load: str | None = None,
) -> DataFrame:
    """Estimate distinct visitors per category and day over a trailing window of ``days``.

    The log is upserted into the stored daily sketches as one ``load``. Estimates come from merging
    the sketches, so a new day needs no historical actions and reloading a log is idempotent.
    """
    clicks = with_event_time(read_table(spark, source, ACTIONS).filter(is_click()))
    sketches = upsert_sketches(
        user_sketches(clicks, F.col("click_category_id").alias("category_id"), "day"),
        resolve_output_path(spark, destination, "category_visitors"),
        source,
        load,
    )
    return (
        sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .groupBy("category_id", F.date_add("day", F.col("age")).alias("day"))
        .agg(
            F.sum(F.when(F.col("age") == 0, F.col("click_count"))).alias("click_count"),
            estimate_distinct_users().alias("visitor_estimate"),
        )
        .filter(F.col("click_count").isNotNull())
    )
