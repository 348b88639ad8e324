"""Daily click forecasts per category."""

from itertools import accumulate
from statistics import median

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.defaults import HOLDOUT_START
from clickloom.functions.actions import is_click
from clickloom.operators.actions import with_event_time
from clickloom.sources.schemas import ACTIONS
from clickloom.sources.tables import read_table
from clickloom.workspace import materialize

_LEVEL_DAYS = 14
_SEASONALITY_HALF_LIFE = 56
_SHARE_HALF_LIFE = 21


def _recency_weighted_median(clicks_by_age: dict[int, int]) -> float:
    """Return the weighted median of daily clicks, with weights decaying exponentially by age."""
    samples = sorted(
        (clicks, age - min(clicks_by_age)) for age, clicks in clicks_by_age.items()
    )
    weights = [0.5 ** (age / _SEASONALITY_HALF_LIFE) for _, age in samples]
    midpoints = [
        cum_weight - weight / 2
        for cum_weight, weight in zip(accumulate(weights), weights)
    ]
    return float(
        np.interp(sum(weights) / 2, midpoints, [clicks for clicks, _ in samples])
    )


def forecast_site_clicks(clicks_by_age: dict[int, int], days: int) -> list[float]:
    """Forecast site-wide clicks for the next ``days`` from totals keyed by age (1 = yesterday).

    Each forecast is the recency-weighted median for its weekday, scaled to the recent level.
    Medians keep outliers such as a one-day sale from distorting later weeks. A week with no clicks
    is treated as missing data.
    """
    weeks = {(age - 1) // 7 for age in clicks_by_age} or {0}
    ages = (7 * week + day for week in weeks for day in range(1, 8))
    max_age = max(clicks_by_age, default=1)
    history = {age: clicks_by_age.get(age, 0) for age in ages if age <= max_age}

    def baseline(age: int) -> float:
        same_weekday = {
            lag: clicks for lag, clicks in history.items() if (lag - age) % 7 == 0
        }
        return _recency_weighted_median(same_weekday or history)

    ratios = [
        history[age] / baseline(age)
        for age in history
        if age <= _LEVEL_DAYS and baseline(age)
    ]
    return [float(baseline(-offset) * median(ratios or [1])) for offset in range(days)]


def category_click_forecast(
    spark: SparkSession, source: str, *, cutoff: str = HOLDOUT_START, days: int = 7
) -> DataFrame:
    """Forecast each category's daily clicks for ``days`` days starting at the cutoff.

    Per-category counts are too noisy to estimate weekly seasonality, so the site total is
    forecast first and allocated by each category's recency-weighted share of clicks.
    """
    clicks = with_event_time(read_table(spark, source, ACTIONS).filter(is_click()))
    category = F.col("click_category_id").alias("category_id")
    daily_counts = materialize(clicks.groupBy(category, "day").count())
    history = daily_counts.withColumn("age", F.datediff(F.lit(cutoff), "day")).filter(
        F.col("age") > 0
    )
    # Safe to collect: one row per calendar day, regardless of traffic volume.
    totals = history.groupBy("age").sum("count").collect()

    site_forecast = F.lit(forecast_site_clicks(dict(totals), days))
    weight = F.sum(F.col("count") * F.pow(0.5, F.col("age") / _SHARE_HALF_LIFE))
    share = F.coalesce(F.try_divide("weight", history.agg(weight).scalar()), F.lit(0.0))
    return (
        history.groupBy("category_id")
        .agg(weight.alias("weight"))
        .select(
            "category_id",
            share.alias("share"),
            F.posexplode(site_forecast).alias("ahead", "site"),
        )
        .withColumn("day", F.date_add(F.lit(cutoff), F.col("ahead")))
        .join(daily_counts, ["category_id", "day"], "left")
        .select(
            "category_id",
            "day",
            F.coalesce("count", F.lit(0)).alias("actual_clicks"),
            (F.col("share") * F.col("site")).alias("forecast_clicks"),
        )
    )
