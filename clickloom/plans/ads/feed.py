"""Data quality jobs for the ad-click feed: malformed lines, late arrivals and banned users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.times import HOUR_MS, SECOND_MS, to_local_date
from clickloom.operators import joins
from clickloom.operators.ad_clicks import parse_clicks, get_rejected_records
from clickloom.operators.joins import find_hot_keys, is_broadcast_size, salted_join
from clickloom.operators.quantiles import percentile_rank, values_at_ranks
from clickloom.plans.ads.log import read_clicks
from clickloom.sources.schemas import BLACKLIST, CLICK_LOG
from clickloom.sources.tables import read_table, overwrite_table
from clickloom.workspace import materialize, resolve_output_path

# Expected number of sampled clicks for a user exactly at the hot-key threshold.
_CLICK_SAMPLE_SIZE = 1_000


class UnreadableLines(ValueError):
    """Raised when the ad-click log contains lines that can't be parsed."""


def ad_line_rejects(
    spark: SparkSession,
    source: str,
    *,
    destination: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Quarantine malformed lines, classified as ``empty``, ``short`` or ``bad_time``.

    With ``strict``, any rejected lines fail the job after they have been written for inspection.
    """
    destination = resolve_output_path(spark, destination, "ad_line_rejects")
    rejects = overwrite_table(
        get_rejected_records(read_table(spark, source, CLICK_LOG)), destination
    )
    if strict and (count := rejects.count()):
        raise UnreadableLines(
            f"{count} lines can't be parsed; they are in {destination}."
        )
    return rejects


def find_hot_users(records: DataFrame) -> list[int]:
    """Find hot user keys for ``salted_join`` by sampling the click log.

    Hot keys only affect a join's partitioning, never its result, so parsing a sample is enough.
    """
    fraction = min(1.0, _CLICK_SAMPLE_SIZE / joins.HOT_ROWS)
    sampled_clicks = parse_clicks(records.sample(fraction, seed=0))
    return find_hot_keys(
        sampled_clicks, ["user_id"], more_than=int(fraction * joins.HOT_ROWS)
    )


def ad_clicks_unlisted(
    spark: SparkSession, source: str, *, zone: str = "UTC"
) -> DataFrame:
    """Filter out clicks from blacklisted users to produce a clean feed for advertisers."""
    records = read_table(spark, source, CLICK_LOG)
    clicks = parse_clicks(records, zone).drop("millis")
    blacklist = read_table(spark, source, BLACKLIST)
    hot_keys = [] if is_broadcast_size(blacklist) else find_hot_users(records)
    return salted_join(clicks, blacklist, ["user_id"], "left_anti", hot_keys).select(
        *clicks.columns
    )


def ad_arrival_lateness(spark: SparkSession, source: str) -> DataFrame:
    """Measure click ingestion delay per arrival day, to decide when to finalize daily totals."""
    received_day = to_local_date("received_at")
    delay_ms = F.unix_millis("received_at") - F.col("millis")
    delay_histogram = materialize(
        read_clicks(spark, source)
        .groupBy(received_day.alias("received_day"), delay_ms.alias("delay"))
        .agg(
            F.count("*").alias("clicks"),
            F.count_if(F.col("day") < received_day).alias("stale"),
        )
    )
    delay_conditions = {
        "early_count": F.col("delay") < 0,
        "over_5s_count": F.col("delay") > 5 * SECOND_MS,
        "over_1h_count": F.col("delay") > HOUR_MS,
    }
    counts = delay_histogram.groupBy("received_day").agg(
        F.sum("clicks").alias("click_count"),
        *(
            F.sum(F.col("clicks") * condition.cast("int")).alias(name)
            for name, condition in delay_conditions.items()
        ),
        F.sum("stale").alias("earlier_day_count"),
    )
    percentiles = values_at_ranks(
        delay_histogram,
        ["received_day"],
        "delay",
        "clicks",
        p50_delay_ms=percentile_rank(50),
        p99_delay_ms=percentile_rank(99),
    )
    return counts.join(percentiles, "received_day")
