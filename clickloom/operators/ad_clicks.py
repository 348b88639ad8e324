"""Parsing and aggregation of the ad-click log, for both batch and streaming DataFrames.

Each line is ``<epoch milliseconds> <area> <city> <user id> <ad id>``, delimited by single spaces.
Area, city and user may be empty, extra fields are ignored, and whitespace is not trimmed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.times import to_local_date

COUNTER_KEYS = ("day", "user_id", "ad_id")
CITY_KEYS = ("day", "area", "city", "ad_id")

_TEXT_FIELDS = ("area", "city", "user_id", "ad_id")
_MAX_TIME_DIGITS = 13
_REST_OF_LINE = " [^ ]* [^ ]* [^ ]* [^ ]"


def _is_parseable() -> Column:
    return F.col("value").rlike(f"^[0-9]{{1,{_MAX_TIME_DIGITS}}}{_REST_OF_LINE}")


def parse_clicks(records: DataFrame, tz: str = "UTC") -> DataFrame:
    """Parse raw records into clicks, skipping malformed lines.

    Each click has ``record_id``, ``received_at``, the line's string fields, its event time as both
    ``click_time`` and ``millis``, and the local ``day`` in time zone ``tz``.
    """
    fields = F.split("value", " ", len(_TEXT_FIELDS) + 2)
    valid_records = records.filter(_is_parseable()).withColumn("fields", fields)
    raw_time = F.get("fields", 0)
    # Spark may reorder filters, so every expression must be safe to evaluate on malformed lines.
    millis = F.when(
        F.octet_length(raw_time) <= _MAX_TIME_DIGITS, raw_time.try_cast("long")
    )
    # Fields are never null. Making them non-nullable avoids join filters that re-split the line.
    values = (
        F.coalesce(F.get("fields", i), F.lit(""))
        for i in range(1, len(_TEXT_FIELDS) + 1)
    )
    clicks = valid_records.select(
        "record_id",
        "received_at",
        F.coalesce(millis, F.lit(0)).alias("millis"),
        *(value.alias(name) for value, name in zip(values, _TEXT_FIELDS)),
    )
    click_time = F.timestamp_millis("millis")
    return clicks.withColumns(
        {"click_time": click_time, "day": to_local_date(click_time, tz)}
    )


def get_rejected_records(records: DataFrame) -> DataFrame:
    """Return the records that ``parse_clicks`` skips, with the first matching ``reason``."""
    line = F.col("value")
    reason = (
        F.when(line.isNull() | (line == ""), "empty")
        .when(~line.rlike(f"^[^ ]*{_REST_OF_LINE}"), "short")
        .otherwise("bad_time")
    )
    return records.filter(line.isNull() | ~_is_parseable()).withColumn("reason", reason)


def count_clicks(clicks: DataFrame, *keys: str | Column) -> DataFrame:
    """Compute ``click_count`` grouped by ``keys``. On a stream, this is a running count."""
    return clicks.groupBy(*keys).agg(F.count("*").alias("click_count"))


def heavy_clickers(counts: DataFrame, threshold: int) -> DataFrame:
    """Return the distinct users with any ``click_count`` of at least ``threshold``."""
    return counts.filter(F.col("click_count") >= threshold).select("user_id").distinct()


def find_banned_users(
    counts: DataFrame, blacklist: DataFrame, threshold: int
) -> DataFrame:
    """Return users who are already blacklisted or have a click count of at least ``threshold``."""
    return (
        heavy_clickers(counts, threshold)
        .unionByName(blacklist.select("user_id"))
        .distinct()
    )


def with_blacklist_flag(
    df: DataFrame, blacklist: DataFrame, flag_col: str = "listed"
) -> DataFrame:
    """Flag blacklisted users in ``flag_col``. Assumes ``df`` has few rows per user."""
    blacklisted_ids = blacklist.select(F.col("user_id").alias("_entry"))
    joined = df.join(
        blacklisted_ids, F.col("user_id").cast("string") == F.col("_entry"), "left"
    )
    return joined.withColumn(flag_col, F.col("_entry").isNotNull()).drop("_entry")
