"""Load the shop's tables into the warehouse for downstream reports."""

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.times import parse_time
from clickloom.operators.actions import normalize_actions
from clickloom.sources.schemas import ACTIONS, CITIES, PRODUCTS, USERS
from clickloom.sources.tables import qualified_name, read_table, overwrite_table
from clickloom.workspace import new_scratch_path, resolve_output_path

SHOP_TABLES = (ACTIONS, USERS, PRODUCTS, CITIES)
PREVIEW_ROWS = 100


def profile_columns(tables: dict[str, DataFrame]) -> DataFrame:
    """Return the row count, null count and exact distinct count of each column in ``tables``.

    Each column is scanned separately in its native type; columns of the same type share a shuffle.
    """
    columns = [(table, *column) for table, df in tables.items() for column in df.dtypes]
    dfs_by_type: dict[str, list[DataFrame]] = {}
    for index, (table, name, dtype) in enumerate(columns):
        column_df = tables[table].select(
            F.lit(index).alias("number"), F.col(name).alias("value")
        )
        dfs_by_type.setdefault(dtype, []).append(column_df)
    value_counts = (
        reduce(DataFrame.union, column_dfs)
        .groupBy("number", "value")
        .count()
        .select("number", "count", F.col("value").isNull().alias("is_null"))
        for column_dfs in dfs_by_type.values()
    )
    # Add a zero-count placeholder row per column so that columns of empty tables still appear in
    # the profile.
    spark = next(iter(tables.values())).sparkSession
    placeholders = spark.range(len(columns), numPartitions=1).selectExpr(
        "int(id) AS number", "0L AS count", "true AS is_null"
    )
    table_names, column_names, _ = (F.lit(list(values)) for values in zip(*columns))
    return (
        reduce(DataFrame.union, value_counts, placeholders)
        .groupBy("number")
        .agg(
            table_names[F.col("number")].alias("table_name"),
            column_names[F.col("number")].alias("column_name"),
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.col("is_null"), F.col("count")).otherwise(0)).alias(
                "null_count"
            ),
            F.count_if(~F.col("is_null")).alias("distinct_count"),
        )
        .drop("number")
    )


def _create_database(spark: SparkSession, database: str | None) -> str:
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {qualified_name(database)}")
        return database
    database = f"shop_{uuid.uuid4().hex}"
    location = new_scratch_path(spark, "warehouse")
    spark.sql(f"CREATE DATABASE {database} LOCATION {{location}}", location=location)
    return database


def warehouse_load(
    spark: SparkSession,
    source: str,
    *,
    database: str | None = None,
    preview: bool = True,
) -> DataFrame:
    """Load the action log and its three dimension tables into a database in overwrite mode.

    All source schemas are validated before anything is overwritten. If ``preview`` is enabled, up
    to 100 rows of each loaded table are printed. Returns a column profile of the loaded tables.
    """
    tables = {table: read_table(spark, source, table) for table in SHOP_TABLES}
    database = _create_database(spark, database)
    location = spark.catalog.getDatabase(database).locationUri

    @inheritable_thread_target(spark)
    def load_table(table: str) -> DataFrame:
        name = qualified_name(database, table)
        # An explicit path lets the overwrite succeed even if the table is no longer in the catalog.
        tables[table].write.saveAsTable(
            name, "parquet", "overwrite", path=f"{location}/{table}"
        )
        return spark.table(name)

    # Load concurrently so the small tables add no wall-clock time.
    with ThreadPoolExecutor(len(tables)) as pool:
        futures = {table: pool.submit(load_table, table) for table in tables}
    loaded_tables = {table: future.result() for table, future in futures.items()}
    if preview:
        for df in loaded_tables.values():
            df.show(PREVIEW_ROWS)
    return profile_columns(loaded_tables)


def actions_typed(
    spark: SparkSession, source: str, *, destination: str | None = None
) -> DataFrame:
    """Normalize the raw action log into a typed, classified table, partitioned by day.

    The table is written to ``<destination>/actions/typed``. Rows with an invalid timestamp go
    unchanged to the sibling ``quarantine`` directory, so each input row is in exactly one output.
    """
    actions = read_table(spark, source, ACTIONS)
    output_dir = resolve_output_path(spark, destination, "actions")
    overwrite_table(
        actions.filter(parse_time("action_time").isNull()), f"{output_dir}/quarantine"
    )
    return overwrite_table(
        normalize_actions(actions), f"{output_dir}/typed", "action_day"
    )
