"""Predict the intended category of a search keyword."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickloom.defaults import HOLDOUT_START
from clickloom.functions.actions import is_click
from clickloom.functions.times import HOUR
from clickloom.operators.actions import get_session_actions, searches
from clickloom.operators.joins import as_of_join, salted_join
from clickloom.operators.ranking import top_per_group
from clickloom.sources.schemas import ACTIONS
from clickloom.sources.tables import read_table, overwrite_table
from clickloom.workspace import materialize, resolve_output_path

# Vote weight of a word that always leads to one category, in units of exact-keyword searches.
_WORD_WEIGHT = 4


def _label_searches(actions: DataFrame, cutoff: str, within_seconds: int) -> DataFrame:
    """Count ``searches`` by keyword, next clicked category and train/holdout split."""
    # Negate times and ids so the as-of join picks the earliest later click, then the lowest id.
    grouped_searches = searches(actions).groupBy(
        "session_id",
        (-F.col("second") - 1).alias("countdown"),
        "keyword",
        (F.col("day") < cutoff).alias("is_known"),
    )
    clicks = actions.filter(is_click()).select(
        "session_id",
        (-F.col("second")).alias("countdown"),
        (-F.col("click_category_id")).alias("negated"),
    )
    return (
        as_of_join(
            grouped_searches.count(),
            clicks,
            ["session_id"],
            "countdown",
            within_seconds - 1,
            HOUR,
        )
        .groupBy("keyword", (-F.col("negated")).alias("category_id"), "is_known")
        .agg(F.sum("count").alias("searches"))
    )


def _explode_terms(keywords: DataFrame) -> DataFrame:
    """Emit one row for the full keyword and one for each of its distinct words."""
    terms = F.concat(F.array("keyword"), F.array_distinct(F.split("keyword", " ")))
    exploded = keywords.select("*", F.posexplode(terms).alias("position", "term"))
    return exploded.withColumn("is_word", F.col("position") > 0).drop("position")


def _train(labelled: DataFrame) -> DataFrame:
    """Compute a ``vote`` per term and category. Rows with a null term hold the category totals."""
    term_counts = (
        _explode_terms(labelled)
        .groupBy("term", "is_word", "category_id")
        .agg(F.sum("searches").alias("vote"))
    )
    # Squaring the shares downweights words that are spread across many categories.
    share = F.col("vote") / (
        F.sum("vote").over(Window.partitionBy("term", "is_word")) + 1
    )
    vote = F.when(F.col("is_word"), _WORD_WEIGHT * share * share).otherwise(
        F.col("vote")
    )
    category_totals = labelled.groupBy("category_id").agg(
        F.sum("searches").alias("vote")
    )
    return term_counts.withColumn("vote", vote).unionByName(
        category_totals, allowMissingColumns=True
    )


def predict_category(keywords: DataFrame, model: DataFrame) -> DataFrame:
    """Return ``predicted_category_id`` for distinct, normalized ``keywords``, even unseen ones."""
    sort_order = [F.desc("vote"), "category_id"]
    votes = (
        salted_join(_explode_terms(keywords), model, ["term", "is_word"])
        .groupBy("keyword", "category_id")
        .agg(F.round(F.sum("vote"), 9).alias("vote"))
    )
    category_totals = model.filter(F.col("term").isNull())
    fallback_category = (
        category_totals.orderBy(*sort_order).limit(1).select("category_id")
    )
    prediction = F.coalesce("category_id", fallback_category.scalar()).alias(
        "predicted_category_id"
    )
    top_categories = top_per_group(votes, ["keyword"], sort_order, 1)
    return keywords.join(top_categories, "keyword", "left").select(
        "keyword", prediction
    )


def search_category_prediction(
    spark: SparkSession,
    source: str,
    *,
    cutoff: str = HOLDOUT_START,
    within_seconds: int = 60,
    model: str | None = None,
) -> DataFrame:
    """Learn which category a search keyword aims at, also for keywords never seen before.

    A search aims at the category that its session clicks first in the ``within_seconds`` after it.
    Returns each keyword with such searches from the cutoff on, and how often the model was right.
    """
    actions = get_session_actions(read_table(spark, source, ACTIONS))
    labelled = materialize(_label_searches(actions, cutoff, within_seconds))
    model = resolve_output_path(spark, model, "search_intent")
    fitted_model = overwrite_table(_train(labelled.filter("is_known")), model)
    holdout = labelled.filter(~F.col("is_known"))
    is_correct = F.col("category_id") == F.col("predicted_category_id")
    return (
        holdout.join(
            predict_category(holdout.select("keyword").distinct(), fitted_model),
            "keyword",
        )
        .groupBy("keyword")
        .agg(
            F.sum("searches").alias("search_count"),
            F.max("predicted_category_id").alias("predicted_category_id"),
            F.sum(F.when(is_correct, F.col("searches")).otherwise(0)).alias(
                "correct_count"
            ),
        )
    )
