"""Counting and ranking categories by clicks, then orders, then payments."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.actions import (
    NO_ID,
    parse_id_list,
    is_click,
    is_order,
    is_payment,
)
from clickloom.operators.ranking import top_per_group

ACTION_COUNT_COLUMNS = ("click_count", "order_count", "pay_count")


def count_actions_by_id(
    actions: DataFrame, entity: str, *keys: str | Column
) -> DataFrame:
    """Count clicks, orders and payments by ``keys`` and ``category`` or ``product`` id.

    Each row counts as a single action type. Every id in a list is counted, including duplicates,
    and ids are compared as strings. All three counts are computed in one pass.
    """
    clicked_ids = F.array(F.col(f"click_{entity}_id").cast("string"))
    ids = (
        F.when(is_click(), F.array_remove(clicked_ids, str(NO_ID)))
        .when(is_order(), parse_id_list(f"order_{entity}_ids"))
        .otherwise(parse_id_list(f"pay_{entity}_ids"))
    )
    filtered = actions.filter(is_click() | is_order() | is_payment())
    return (
        filtered.withColumn(f"{entity}_id", F.explode(ids))
        .groupBy(*keys, f"{entity}_id")
        .agg(
            F.count_if(is_click()).alias("click_count"),
            F.count_if(is_order()).alias("order_count"),
            F.count_if(is_payment()).alias("pay_count"),
        )
    )


def count_category_actions(actions: DataFrame, *keys: str | Column) -> DataFrame:
    """Count clicks, orders and payments by ``keys`` and ``category_id``."""
    return count_actions_by_id(actions, "category", *keys)


def roll_up_category_counts(counts: DataFrame, *keys: str | Column) -> DataFrame:
    """Sum finer-grained category counts by ``keys`` and ``category_id``."""
    sums = (F.sum(name).alias(name) for name in ACTION_COUNT_COLUMNS)
    return counts.groupBy(*keys, "category_id").agg(*sums)


def category_rank_order() -> list[Column]:
    """Return the sort order for all category rankings, with the string id as the tiebreaker."""
    return [*(F.desc(name) for name in ACTION_COUNT_COLUMNS), F.asc("category_id")]


def hottest(counts: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` categories in rank order."""
    return counts.orderBy(*category_rank_order()).limit(limit)


def hottest_per_group(counts: DataFrame, keys: Sequence[str], limit: int) -> DataFrame:
    """Return the top ``limit`` categories per ``keys``, with their ``category_rank``."""
    ranked = top_per_group(counts, keys, category_rank_order(), limit, "category_rank")
    return ranked.select(*keys, "category_id", "category_rank", *ACTION_COUNT_COLUMNS)


def get_category_clicks(actions: DataFrame) -> DataFrame:
    """Return click actions, with ``category_id`` cast to string to match the rankings."""
    clicks = actions.filter(is_click())
    return clicks.withColumn("category_id", F.col("click_category_id").cast("string"))


def count_session_clicks(clicks: DataFrame, *keys: str) -> DataFrame:
    """Count clicks by ``keys``, category and session. Null session ids count as one session."""
    return clicks.groupBy(*keys, "category_id", "session_id").agg(
        F.count("*").alias("click_count")
    )


def top_sessions_by_clicks(
    counts: DataFrame, keys: Sequence[str], limit: int
) -> DataFrame:
    """Return the top ``limit`` sessions by clicks per ``keys``, breaking ties by lowest id."""
    return top_per_group(counts, keys, [F.desc("click_count"), "session_id"], limit)


def top_sessions_for_top_categories(
    actions: DataFrame, category_limit: int, session_limit: int
) -> DataFrame:
    """Return the sessions with the most clicks in each of the top categories."""
    top_ids = hottest(count_category_actions(actions), category_limit).select(
        "category_id"
    )
    # Safe to broadcast: there are at most category_limit rows.
    clicks = get_category_clicks(actions).join(
        F.broadcast(top_ids), "category_id", "left_semi"
    )
    return top_sessions_by_clicks(
        count_session_clicks(clicks), ["category_id"], session_limit
    )
