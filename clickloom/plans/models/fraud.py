"""Ad-click fraud scoring based on similarity to blacklisted users."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.times import MINUTE_MS, slot
from clickloom.operators.ad_clicks import count_clicks, with_blacklist_flag
from clickloom.plans.ads.log import read_clicks
from clickloom.plans.models.classifier import (
    predict_probability,
    save_and_reload,
    train,
)
from clickloom.sources.schemas import BLACKLIST
from clickloom.sources.tables import read_table
from clickloom.workspace import materialize, resolve_output_path

_MODEL_NAME = "ad_fraud"
_NUM_FOLDS = 3
_NIGHT_MINUTES = 6 * 60


def _feature_columns() -> list[Column]:
    count_cols = (
        "click_count",
        "daily_peak",
        "ads",
        "cities",
        "areas",
        "minutes",
        "minute_peak",
    )
    return [*(F.log1p(col_name) for col_name in count_cols), F.col("night_share")]


def build_click_features(clicks: DataFrame) -> DataFrame:
    """Build per-user features for click volume and distribution across ads, locations and time."""
    minute = slot("millis", MINUTE_MS).alias("minute")
    clicks = materialize(
        clicks.select("user_id", "day", "ad_id", "area", "city", minute)
    )

    def aggregate_by_user(*keys: str, **aggregations: Column) -> DataFrame:
        agg_exprs = (expr.alias(name) for name, expr in aggregations.items())
        return count_clicks(clicks, "user_id", *keys).groupBy("user_id").agg(*agg_exprs)

    is_night = F.col("minute") % (24 * 60) < _NIGHT_MINUTES
    volume_features = aggregate_by_user(
        "day",
        "ad_id",
        click_count=F.sum("click_count"),
        daily_peak=F.max("click_count"),
        ads=F.count_distinct("ad_id"),
    )
    geo_features = aggregate_by_user(
        "area", "city", cities=F.count("*"), areas=F.count_distinct("area")
    )
    time_features = aggregate_by_user(
        "minute",
        minutes=F.count("*"),
        minute_peak=F.max("click_count"),
        night_share=F.avg(is_night.cast("int")),
    )
    return volume_features.join(geo_features, "user_id").join(time_features, "user_id")


def score_new_users(clicks: DataFrame, model: str) -> DataFrame:
    """Compute a ``fraud_score`` for each user in ``clicks`` with the model saved in ``model``."""
    score = predict_probability(
        LogisticRegressionModel.load(f"{model}/{_MODEL_NAME}"), _feature_columns()
    )
    return build_click_features(clicks).select(
        "user_id", "click_count", score.alias("fraud_score")
    )


def ad_fraud_scores(
    spark: SparkSession, source: str, *, model: str | None = None
) -> DataFrame:
    """Score ad clickers by similarity to blacklisted users to detect abuse below the ban threshold.

    Scores are out-of-fold predictions, so a user's own blacklist label never leaks into their
    score. The saved model is trained on all users.
    """
    features = build_click_features(read_clicks(spark, source))
    users = materialize(
        with_blacklist_flag(features, read_table(spark, source, BLACKLIST))
    )
    fold = F.pmod(F.xxhash64("user_id"), F.lit(_NUM_FOLDS)).cast("int")
    training_sets = [
        users,
        *(users.filter(fold != held_out) for held_out in range(_NUM_FOLDS)),
    ]
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(spark)(train),
                training_set,
                _feature_columns(),
                "listed",
            )
            for training_set in training_sets
        ]
    full_model, *fold_models = (future.result() for future in futures)
    save_and_reload(full_model, resolve_output_path(spark, model, _MODEL_NAME))
    scores = F.array(
        *(
            predict_probability(fold_model, _feature_columns())
            for fold_model in fold_models
        )
    )
    score = F.get(scores, fold).alias("fraud_score")
    return users.select("user_id", "click_count", "listed", score)
