"""Predict whether an existing user will return."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.defaults import HOLDOUT_START
from clickloom.operators.actions import with_event_time
from clickloom.plans.models.classifier import (
    predict_probability,
    save_and_reload,
    train,
)
from clickloom.sources.schemas import ACTIONS
from clickloom.sources.tables import read_table
from clickloom.workspace import materialize, resolve_output_path

# Half-lives, in days, of the exponentially decayed active-day counts.
_HALF_LIVES = (2, 7, 21)

# Number of training periods before the cutoff. Their labels are all known by the cutoff.
_TRAINING_PERIODS = 2


def _feature_columns() -> list[Column]:
    decay_features = (f"activity_{half_life}" for half_life in _HALF_LIVES)
    return [
        F.log1p(name)
        for name in ("days_away", "days_known", "recent_actions", *decay_features)
    ]


def _build_user_histories(actions: DataFrame, cutoff: str, days: int) -> DataFrame:
    """Build each user's features and label as of 0, 1, 2 ... ``periods_back`` from the cutoff."""
    age_days = F.datediff(F.lit(cutoff), "day") - F.col("periods_back") * days
    days_ago = F.when(age_days > 0, age_days)
    return (
        actions.groupBy("user_id", "day")
        .count()
        .withColumn(
            "periods_back", F.explode(F.sequence(F.lit(0), F.lit(_TRAINING_PERIODS)))
        )
        .groupBy("user_id", "periods_back")
        .agg(
            F.max(age_days.between(1 - days, 0)).alias("returned"),
            F.min(days_ago).alias("days_away"),
            F.max(days_ago).alias("days_known"),
            F.sum(F.col("count") * F.pow(0.5, days_ago / days)).alias("recent_actions"),
            *(
                F.sum(F.pow(0.5, days_ago / half_life)).alias(f"activity_{half_life}")
                for half_life in _HALF_LIVES
            ),
        )
        .filter(F.col("days_away").isNotNull())
    )


def user_return_prediction(
    spark: SparkSession,
    source: str,
    *,
    cutoff: str = HOLDOUT_START,
    days: int = 7,
    model: str | None = None,
) -> DataFrame:
    """Predict which existing users return within ``days``, to target those likely to churn."""
    actions = with_event_time(read_table(spark, source, ACTIONS))
    histories = materialize(_build_user_histories(actions, cutoff, days))
    fitted_model = train(
        histories.filter(F.col("periods_back") > 0), _feature_columns(), "returned"
    )
    fitted_model = save_and_reload(
        fitted_model, resolve_output_path(spark, model, "user_return")
    )
    probability = predict_probability(fitted_model, _feature_columns()).alias(
        "return_probability"
    )
    return histories.filter(F.col("periods_back") == 0).select(
        "user_id", "returned", probability
    )
