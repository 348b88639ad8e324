"""Page paths that lead to a session's first order.

Rows are sorted by time, then by page, with orders after other rows of the same second and page.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickloom.functions.actions import is_order
from clickloom.operators.absorption import absorption_probabilities
from clickloom.operators.actions import get_session_actions
from clickloom.operators.ordered import with_group_aggregate, with_lead_lag
from clickloom.operators.ranking import top_per_group
from clickloom.operators.sessions import page_visits, session_hour
from clickloom.sources.schemas import ACTIONS
from clickloom.sources.tables import read_table
from clickloom.workspace import materialize_with_metrics

_SORT_COLUMNS = ["second", "page_id", "is_order"]


def _read_until_first_order(spark: SparkSession, source: str) -> DataFrame:
    """Read each session's visits through its ``first_order`` (if any), counting that order once."""
    actions = get_session_actions(read_table(spark, source, ACTIONS))
    sort_key = F.struct(*_SORT_COLUMNS)
    is_order_row = F.col("is_order")
    visits = with_group_aggregate(
        page_visits(actions, is_order().alias("is_order")),
        ["session_id"],
        session_hour(),
        first_order=(F.min, F.when(is_order_row, sort_key)),
    )
    truncated = visits.filter(
        F.col("first_order").isNull() | (sort_key <= F.col("first_order"))
    )
    return truncated.withColumn(
        "copies", F.when(is_order_row, 1).otherwise(F.col("copies"))
    )


def paths_to_order(
    spark: SparkSession, source: str, *, lead_pages: int = 3, limit: int = 100
) -> DataFrame:
    """Find the most common paths to a first order: up to ``lead_pages`` pages, then its page."""
    max_length = lead_pages + 1
    visits = _read_until_first_order(spark, source).filter(
        F.col("first_order").isNotNull()
    )
    last_visits = top_per_group(
        visits, ["session_id"], list(map(F.desc, _SORT_COLUMNS)), max_length, "back"
    )
    steps = F.array_repeat(
        F.struct("back", "page_id"), F.least("copies", F.lit(max_length)).cast("int")
    )
    reversed_path = F.slice(
        F.sort_array(F.flatten(F.collect_list(steps)))["page_id"], 1, max_length
    )
    path = F.array_join(F.reverse(reversed_path).cast("array<string>"), "-")
    session_paths = last_visits.groupBy("session_id").agg(path.alias("path"))
    path_counts, metrics = materialize_with_metrics(
        session_paths.groupBy("path").agg(F.count("*").alias("session_count")),
        sessions=F.sum("session_count"),
    )
    rank_order = [F.desc("session_count"), "path"]
    return (
        path_counts.orderBy(*rank_order)
        .limit(limit)
        .select(
            "path",
            F.row_number().over(Window.orderBy(*rank_order)).alias("path_rank"),
            "session_count",
            (F.col("session_count") / F.lit(metrics["sessions"])).alias(
                "session_share"
            ),
        )
    )


def page_order_probability(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the probability that a visitor on each page orders before exiting.

    Sessions are truncated at their first order and modeled as an absorbing Markov chain, using
    each page's observed transition frequencies: order, move to another page, or exit.
    """
    visits = _read_until_first_order(spark, source)
    visits_with_next = with_lead_lag(
        visits,
        ["session_id"],
        _SORT_COLUMNS,
        [session_hour()],
        next_page=("page_id", 1),
    )
    self_loop = F.struct(
        F.col("page_id").alias("target"), (F.col("copies") - 1).alias("weight")
    )
    next_step = F.struct(F.col("next_page").alias("target"), F.lit(1).alias("weight"))
    transitions = (
        visits_with_next.select(
            "page_id", "is_order", F.inline(F.array(self_loop, next_step))
        )
        .filter(F.col("weight") > 0)
        .groupBy(
            F.col("page_id").alias("state"),
            "target",
            F.col("is_order").alias("succeeds"),
        )
        .agg(F.sum("weight").alias("weight"))
    )
    return absorption_probabilities(transitions).select(
        F.col("state").alias("page_id"),
        F.col("weight").alias("visit_count"),
        F.col("success").alias("order_probability"),
    )
