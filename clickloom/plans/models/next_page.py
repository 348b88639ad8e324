"""Next-page prediction from a visitor's last two pages."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickloom.defaults import HOLDOUT_START
from clickloom.functions.times import epoch_seconds_to_date
from clickloom.operators.actions import get_session_actions
from clickloom.operators.ordered import with_lead_lag
from clickloom.operators.ranking import top_per_group
from clickloom.operators.sessions import page_visits, session_hour
from clickloom.sources.schemas import ACTIONS
from clickloom.sources.tables import read_table, overwrite_table
from clickloom.workspace import materialize, resolve_output_path

# Sentinel for the previous page of a session's first row.
NO_PAGE = -1

# Pseudocount: a context needs about this many observations to outweigh the page-level prior.
_SMOOTHING = 30

_CONTEXT_COLUMNS = ["previous_page", "page_id"]


def _count_cases(actions: DataFrame, cutoff: str) -> DataFrame:
    """Count transitions by context, next page (``answer``) and whether it precedes the cutoff."""
    visits = with_lead_lag(
        page_visits(actions),
        ["session_id"],
        ["second", "page_id"],
        [session_hour()],
        before=("page_id", -1),
        after=("page_id", 1),
        after_second=("second", 1),
    ).fillna(NO_PAGE, ["before"])
    copies = F.col("copies")

    def transition_struct(
        previous: Column, label_col: str, time_col: str, count: Column
    ) -> Column:
        return F.struct(
            previous.alias("previous_page"),
            F.col(label_col).alias("answer"),
            (epoch_seconds_to_date(time_col) < cutoff).alias("is_known"),
            count.alias("cases"),
        )

    prev_page = F.col("before")
    page = F.col("page_id")
    first_copy = transition_struct(
        prev_page, "page_id", "second", F.least(copies - 1, F.lit(1))
    )
    middle_copies = transition_struct(page, "page_id", "second", copies - 2)
    last_copy = transition_struct(
        F.when(copies > 1, page).otherwise(prev_page), "after", "after_second", F.lit(1)
    )
    return (
        visits.select(
            "page_id", F.inline(F.array(first_copy, middle_copies, last_copy))
        )
        .filter((F.col("cases") > 0) & F.col("answer").isNotNull())
        .groupBy(*_CONTEXT_COLUMNS, "answer", "is_known")
        .agg(F.sum("cases").alias("cases"))
    )


def _train(transitions: DataFrame) -> DataFrame:
    """Return the most likely next page per context, per page (null previous page) and overall."""

    def top_prediction(scores: DataFrame, *keys: str) -> DataFrame:
        return top_per_group(scores, keys, [F.desc("score"), "answer"], 1)

    page_scores = (
        transitions.groupBy("page_id", "answer")
        .agg(F.sum("cases").alias("score"))
        .withColumn(
            "usual", F.col("score") / F.sum("score").over(Window.partitionBy("page_id"))
        )
    )
    max_prior = F.max("usual").over(Window.partitionBy("page_id"))
    # Store a context only if a smoothed score exceeds the best score from the page prior alone.
    context_scores = (
        transitions.join(
            page_scores.withColumn("best_usual", max_prior), ["page_id", "answer"]
        )
        .withColumn("score", F.col("cases") + _SMOOTHING * F.col("usual"))
        .filter(F.col("score") > _SMOOTHING * F.col("best_usual"))
    )
    global_scores = transitions.groupBy("answer").agg(F.sum("cases").alias("score"))
    global_fallback = global_scores.orderBy(F.desc("score"), "answer").limit(1)
    return (
        top_prediction(context_scores, *_CONTEXT_COLUMNS)
        .unionByName(top_prediction(page_scores, "page_id"), allowMissingColumns=True)
        .unionByName(global_fallback, allowMissingColumns=True)
        .select(*_CONTEXT_COLUMNS, F.col("answer").alias("predicted_page"))
    )


def predict_next_page(contexts: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_page`` to distinct contexts, backing off to the page, then global level."""
    fallbacks = model.filter(F.col("previous_page").isNull())
    page_fallbacks = fallbacks.select(
        "page_id", F.col("predicted_page").alias("by_page")
    )
    global_fallback = (
        fallbacks.filter(F.col("page_id").isNull()).select("predicted_page").scalar()
    )
    prediction = F.coalesce("predicted_page", "by_page", global_fallback).alias(
        "predicted_page"
    )
    joined = contexts.join(model, _CONTEXT_COLUMNS, "left").join(
        page_fallbacks, "page_id", "left"
    )
    return joined.select(*contexts.columns, prediction)


def next_page_prediction(
    spark: SparkSession,
    source: str,
    *,
    cutoff: str = HOLDOUT_START,
    model: str | None = None
) -> DataFrame:
    """Predict a visitor's next page from the last two, for preloading and navigation hints.

    Returns each two-page context in the holdout period with its total and correct predictions.
    """
    transitions = materialize(
        _count_cases(get_session_actions(read_table(spark, source, ACTIONS)), cutoff)
    )
    fitted_model = overwrite_table(
        _train(transitions.filter("is_known")),
        resolve_output_path(spark, model, "next_page"),
    )
    is_correct = F.col("answer") == F.col("predicted_page")
    return (
        predict_next_page(transitions.filter(~F.col("is_known")), fitted_model)
        .groupBy(*_CONTEXT_COLUMNS)
        .agg(
            F.sum("cases").alias("case_count"),
            F.max("predicted_page").alias("predicted_page"),
            F.sum(F.when(is_correct, F.col("cases")).otherwise(0)).alias(
                "correct_count"
            ),
        )
    )
