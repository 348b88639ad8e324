"""Format and referential integrity checks for the action log."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.actions import NO_ID, has_session, is_click
from clickloom.functions.times import parse_time
from clickloom.operators.actions import ID_LIST_COLUMNS
from clickloom.sources.schemas import ACTIONS, CITIES, PRODUCTS, USERS
from clickloom.sources.tables import read_table

# Matches anything invalid in a comma-separated list of IDs. Searching for violations instead of
# matching the whole list avoids a regex stack overflow on long lists.
_MALFORMED_LIST_PATTERN = r"[^0-9,]|,,|^,|,\z|^\z"


def _format_checks() -> dict[str, Column]:
    is_valid_time = parse_time("action_time").isNotNull()
    action_date = F.substring("action_time", 1, len("yyyy-MM-dd"))
    type_flags = (
        is_click(),
        F.isnotnull("order_category_ids"),
        F.isnotnull("pay_category_ids"),
    )
    return {
        "bad_time": ~is_valid_time,
        "date_mismatch": is_valid_time & ~F.col("date").eqNullSafe(action_date),
        "no_session": ~has_session(),
        "mixed_kinds": sum(flag.cast("int") for flag in type_flags) > 1,
        "bad_list": reduce(
            or_,
            (F.col(name).rlike(_MALFORMED_LIST_PATTERN) for name in ID_LIST_COLUMNS),
        ),
    }


# Check name -> (foreign key column in the log, dimension table, dimension key column).
_FOREIGN_KEY_CHECKS = {
    "unknown_user": ("user_id", USERS, "user_id"),
    "unknown_city": ("city_id", CITIES, "city_id"),
    "unknown_product": ("click_product_id", PRODUCTS, "product_id"),
}


def action_quality_report(spark: SparkSession, source: str) -> DataFrame:
    """Count the action log rows that fail each of nine data quality checks.

    The log is scanned once and aggregated by check, and also by ID for foreign key checks.
    """
    actions_df = read_table(spark, source, ACTIONS)
    row_count = F.col("count")
    candidate_counts = {
        **{
            name: F.when(is_invalid, row_count)
            for name, is_invalid in _format_checks().items()
        },
        "unknown_user": row_count,
        "unknown_city": row_count,
        "unknown_product": F.when(F.col("click_product_id") != NO_ID, row_count),
        "repeated_row": row_count - 1,
    }

    def build_metric(name: str, count: Column) -> Column:
        foreign_key = (
            F.col(_FOREIGN_KEY_CHECKS[name][0])
            if name in _FOREIGN_KEY_CHECKS
            else F.lit(None).cast("long")
        )
        return F.struct(
            F.lit(name).alias("name"), foreign_key.alias("id"), count.alias("rows")
        )

    metrics = [
        build_metric(*entry)
        for entry in (*candidate_counts.items(), ("total_rows", row_count))
    ]
    dimension_key_dfs = (
        read_table(spark, source, table).select(
            F.lit(name).alias("name"), F.col(key).alias("id")
        )
        for name, (_, table, key) in _FOREIGN_KEY_CHECKS.items()
    )
    total_exprs = (
        F.coalesce(F.sum(F.when(F.col("name") == name, F.col("rows"))), F.lit(0)).alias(
            name
        )
        for name in (*candidate_counts, "total_rows")
    )
    return (
        actions_df.groupBy(*actions_df.columns)
        .count()
        .select(F.inline(F.array(*metrics)))
        .filter(F.col("rows") > 0)
        .groupBy("name", "id")
        .agg(F.sum("rows").alias("rows"))
        .join(reduce(DataFrame.union, dimension_key_dfs), ["name", "id"], "left_anti")
        .agg(*total_exprs)
        .unpivot("total_rows", list(candidate_counts), "check_name", "failed_rows")
        .select("check_name", "failed_rows", "total_rows")
    )
