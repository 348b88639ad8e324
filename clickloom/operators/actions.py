"""Filters and projections of the action log, for both batch and streaming DataFrames."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.functions.actions import (
    NO_ID,
    action_type,
    has_session,
    parse_id_list,
    is_order,
    is_payment,
    is_search,
    normalize_keyword,
)
from clickloom.functions.times import (
    SECOND_MS,
    parse_date,
    parse_time,
    to_epoch_seconds,
)

ID_LIST_COLUMNS = (
    "order_category_ids",
    "order_product_ids",
    "pay_category_ids",
    "pay_product_ids",
)


def filter_by_period(
    actions: DataFrame, start: str | None = None, end: str | None = None
) -> DataFrame:
    """Return actions with ``start <= action_time <= end``. Missing or blank bounds are ignored.

    Times are compared as strings to allow predicate pushdown. A date-only ``end`` sorts before
    every timestamp on that date, so it excludes the whole day.
    """
    if start and start.strip():
        actions = actions.filter(F.col("action_time") >= start)
    if end and end.strip():
        actions = actions.filter(F.col("action_time") <= end)
    return actions


def with_event_time(actions: DataFrame) -> DataFrame:
    """Add ``acted_at``, epoch ``second`` and ``day``, dropping actions without a valid time."""
    # Spark would inline a plain expression into every filter on it; a generator is evaluated once.
    parsed = actions.withColumn(
        "acted_at", F.explode(F.array(parse_time("action_time")))
    )
    return parsed.filter(F.col("acted_at").isNotNull()).withColumns(
        {"second": to_epoch_seconds("acted_at"), "day": F.col("acted_at").cast("date")}
    )


def get_session_actions(actions: DataFrame) -> DataFrame:
    """Return actions that have a session and a valid time, with event time columns added."""
    return with_event_time(actions.filter(has_session()))


def searches(actions: DataFrame) -> DataFrame:
    """Return non-blank searches with their normalized ``keyword``."""
    valid_searches = actions.filter(is_search() & (F.trim("search_keyword") != ""))
    return valid_searches.withColumn("keyword", normalize_keyword("search_keyword"))


def get_order_events(actions: DataFrame) -> DataFrame:
    """Return timestamped orders in the ad-click format: string ``user_id`` and epoch ``millis``."""
    return with_event_time(actions.filter(is_order())).select(
        F.col("user_id").cast("string"), (F.col("second") * SECOND_MS).alias("millis")
    )


def get_basket_events(actions: DataFrame) -> DataFrame:
    """Return distinct timestamped orders and payments as ``(user_id, basket, second, is_payment)``.

    ``basket`` is the raw product id list. Events without one can't be matched and are dropped.
    """
    basket = F.when(is_order(), F.col("order_product_ids")).otherwise(
        F.col("pay_product_ids")
    )
    events = with_event_time(actions.filter(is_order() | is_payment())).select(
        "user_id", basket.alias("basket"), "second", is_payment().alias("is_payment")
    )
    return events.filter(F.col("basket") != "").distinct()


def get_order_baskets(actions: DataFrame, ids_col: str) -> DataFrame:
    """Return each order's sorted, distinct ids in ``ids_col`` as ``items``; skip empty lists."""
    items = F.sort_array(F.array_distinct(parse_id_list(ids_col)))
    return actions.filter(is_order() & F.col(ids_col).rlike("[^,]")).select(
        items.alias("items")
    )


def normalize_actions(actions: DataFrame) -> DataFrame:
    """Return timestamped actions with ``kind``, parsed dates and id lists, and NO_ID as null."""
    return with_event_time(actions).select(
        F.col("day").alias("action_day"),
        parse_date("date").alias("log_date"),
        "user_id",
        "session_id",
        "page_id",
        F.col("acted_at").alias("action_time"),
        action_type().alias("kind"),
        "search_keyword",
        F.nullif("click_category_id", F.lit(NO_ID)).alias("click_category_id"),
        F.nullif("click_product_id", F.lit(NO_ID)).alias("click_product_id"),
        *(parse_id_list(name).alias(name) for name in ID_LIST_COLUMNS),
        "city_id",
    )
