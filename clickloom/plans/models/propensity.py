"""Order propensity prediction from early session activity."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickloom.defaults import HOLDOUT_START
from clickloom.functions.actions import action_type
from clickloom.functions.times import epoch_seconds_to_date
from clickloom.operators.actions import get_session_actions
from clickloom.operators.joins import salted_join
from clickloom.operators.ordered import with_group_aggregate
from clickloom.operators.sessions import page_visits, session_hour
from clickloom.plans.models.classifier import (
    predict_probability,
    save_and_reload,
    train,
)
from clickloom.sources.schemas import ACTIONS
from clickloom.sources.tables import read_table
from clickloom.workspace import (
    materialize,
    materialize_with_metrics,
    resolve_output_path,
)

# Columns to target-encode, and the session count at which observations and prior weigh equally.
_TARGET_ENCODING_SMOOTHING = {"user_id": 10, "entry_page": 30, "last_page": 30}


def _feature_columns() -> list[Column]:
    return [
        *(
            F.log1p(col_name)
            for col_name in ("actions", "clicks", "searches", "seconds")
        ),
        F.least("payments", F.lit(1)),
        *(F.col(f"{key}_record") for key in _TARGET_ENCODING_SMOOTHING),
    ]


def _build_early_session_features(
    actions: DataFrame, cutoff: str, opening_seconds: int
) -> DataFrame:
    """Build one feature row per session with no order in its first ``opening_seconds``.

    Sessions that start before the cutoff are truncated at the cutoff.
    """
    visits = page_visits(actions, F.col("user_id"), action_type().alias("kind"))
    visits_with_start = with_group_aggregate(
        visits, ["session_id"], session_hour(), start=(F.min, F.col("second"))
    ).withColumn("start_day", epoch_seconds_to_date("start"))
    elapsed_seconds = F.col("second") - F.col("start")
    is_early = elapsed_seconds <= opening_seconds
    is_order = F.col("kind") == "order"
    early_visit = F.when(is_early, F.struct("second", "page_id", "user_id"))

    def count_early_actions(*kinds: str) -> Column:
        return F.sum(
            F.when(is_early & F.col("kind").isin(*kinds), F.col("copies")).otherwise(0)
        )

    return (
        visits_with_start.filter(is_early | is_order)
        .filter(
            (F.col("start_day") >= cutoff) | (epoch_seconds_to_date("second") < cutoff)
        )
        .groupBy("session_id", "start_day")
        .agg(
            F.max(is_order).alias("ordered"),
            count_early_actions("order").alias("orders"),
            count_early_actions("click", "search", "pay", "view").alias("actions"),
            count_early_actions("click").alias("clicks"),
            count_early_actions("search").alias("searches"),
            count_early_actions("pay").alias("payments"),
            F.max(F.when(is_early, elapsed_seconds)).alias("seconds"),
            F.min(early_visit)["user_id"].alias("user_id"),
            F.min(early_visit)["page_id"].alias("entry_page"),
            F.max(early_visit)["page_id"].alias("last_page"),
        )
        .filter(F.col("orders") == 0)
    )


def _with_target_encodings(
    sessions: DataFrame, is_train: Column, base_rate: float
) -> DataFrame:
    """Add target encodings: each value's smoothed order rate on prior days minus the base rate."""
    key_structs = (
        F.struct(
            F.lit(key).alias("key"),
            F.col(key).alias("value"),
            F.lit(smoothing).alias("doubt"),
        )
        for key, smoothing in _TARGET_ENCODING_SMOOTHING.items()
    )
    day_window = Window.partitionBy("key", "value").orderBy("start_day")
    history_window = day_window.rowsBetween(Window.unboundedPreceding, -1)
    session_count = F.sum(F.count_if(is_train)).over(history_window)
    order_count = F.sum(F.count_if(is_train & F.col("ordered"))).over(history_window)
    excess_rate = F.coalesce(
        (order_count - base_rate * session_count) / (session_count + F.col("doubt")),
        F.lit(0.0),
    )
    encodings = materialize(
        sessions.select("start_day", "ordered", F.inline(F.array(*key_structs)))
        .groupBy("key", "value", "doubt", "start_day")
        .agg(excess_rate.alias("record"))
    )
    for key in _TARGET_ENCODING_SMOOTHING:
        key_encodings = encodings.filter(F.col("key") == key).select(
            F.col("value").alias(key),
            "start_day",
            F.col("record").alias(f"{key}_record"),
        )
        sessions = salted_join(sessions, key_encodings, [key, "start_day"])
    return sessions


def session_order_propensity(
    spark: SparkSession,
    source: str,
    *,
    cutoff: str = HOLDOUT_START,
    opening_seconds: int = 60,
    model: str | None = None,
) -> DataFrame:
    """Predict order probability for sessions with no order in their first ``opening_seconds``."""
    actions = get_session_actions(read_table(spark, source, ACTIONS))
    is_train = F.col("start_day") < cutoff
    sessions, metrics = materialize_with_metrics(
        _build_early_session_features(actions, cutoff, opening_seconds),
        usual_rate=F.coalesce(
            F.avg(F.when(is_train, F.col("ordered").cast("int"))), F.lit(0.0)
        ),
    )
    examples = _with_target_encodings(sessions, is_train, metrics["usual_rate"])
    fitted_model = train(examples.filter(is_train), _feature_columns(), "ordered")
    fitted_model = save_and_reload(
        fitted_model, resolve_output_path(spark, model, "order_propensity")
    )
    probability = predict_probability(fitted_model, _feature_columns()).alias(
        "order_probability"
    )
    return examples.filter(~is_train).select("session_id", "ordered", probability)
