"""Saved parameter sets for the batch reports, stored as JSON objects in ``report_condition``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.sources.schemas import CONDITIONS
from clickloom.sources.tables import read_table, overwrite_table
from clickloom.workspace import resolve_output_path

# JSON fields used by the reports. Other fields are ignored.
_PARAMS_SCHEMA = "startDate string, endDate string, targetPageFlow string"


def _parse_date_bound(date_str: Column) -> Column:
    return F.when(date_str.rlike(r"\S"), date_str)


def _parse_funnel(page_flow: Column) -> Column:
    def parse_page_id(token: Column) -> Column:
        return F.when(token.rlike(r"^ *-?[0-9]+ *\z"), token.try_cast("long"))

    page_ids = F.transform(F.split(page_flow, ","), parse_page_id)
    return F.when(F.forall(page_ids, lambda page_id: page_id.isNotNull()), page_ids)


def parse_conditions(conditions_df: DataFrame, needs_funnel: bool = False) -> DataFrame:
    """Add ``start`` and ``end`` (null if unbounded), ``funnel`` and ``problem`` (null if valid)."""
    # Wrap in an array so the JSON parser also rejects trailing text after a complete object.
    json_array = F.concat(F.lit("["), "params", F.lit("]"))
    parsed = F.from_json(
        json_array, f"array<struct<{_PARAMS_SCHEMA}>>", {"allowSingleQuotes": "false"}
    )
    params = F.when(F.array_size(parsed) == 1, F.get(parsed, 0))
    skip_reason = F.when(params.isNull(), "unreadable_parameters")
    if needs_funnel:
        skip_reason = skip_reason.when(F.col("funnel").isNull(), "unreadable_funnel")
    return conditions_df.withColumns(
        {
            "start": _parse_date_bound(params["startDate"]),
            "end": _parse_date_bound(params["endDate"]),
            "funnel": _parse_funnel(params["targetPageFlow"]),
        }
    ).withColumn("problem", skip_reason)


def read_conditions(
    spark: SparkSession,
    source: str,
    destination: str | None = None,
    needs_funnel: bool = False,
) -> DataFrame:
    """The usable conditions. The others are listed in ``<destination>/skipped_conditions``."""
    conditions_df = parse_conditions(
        read_table(spark, source, CONDITIONS), needs_funnel
    )
    invalid_df = conditions_df.filter(F.col("problem").isNotNull())
    overwrite_table(
        invalid_df.select("condition_id", "params", "problem"),
        resolve_output_path(spark, destination, "skipped_conditions"),
    )
    valid_df = conditions_df.filter(F.col("problem").isNull())
    return valid_df.select("condition_id", "start", "end", "funnel")
