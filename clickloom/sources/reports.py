"""Append-only report tables, with each run's rows identified by a task ID."""

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.workspace import new_scratch_path, materialize

JDBC_PREFIX = "jdbc:"


def with_task_id(df: DataFrame, task_id: str) -> DataFrame:
    """Add the run's ``task_id`` as the first column."""
    return df.select(F.lit(task_id).alias("task_id"), "*")


def _insert_jdbc(df: DataFrame, url: str, table: str, options: dict[str, str]) -> None:
    """Insert ``df`` in one transaction, matching an existing table's columns by position."""
    try:
        target_cols = df.sparkSession.read.jdbc(url, table, properties=options).columns
    except (AnalysisException, Py4JJavaError):
        # The write creates the table if it is missing. Any other error is raised again there.
        target_cols = df.columns
    properties = {"numPartitions": "1", **options}
    df.toDF(*target_cols).write.jdbc(url, table, mode="append", properties=properties)


def append_report(
    df: DataFrame,
    table: str,
    destination: str | None = None,
    task_id: str | None = None,
    jdbc_options: dict[str, str] | None = None,
) -> DataFrame:
    """Append one run's rows to a report table and return them.

    ``destination`` is a JDBC URL, with ``jdbc_options`` such as ``user`` and ``password``, or a
    directory of Parquet tables partitioned by task ID. Earlier runs are always preserved, even
    those with the same ``task_id``.
    """
    spark = df.sparkSession
    run_id = task_id or str(uuid.uuid4())
    report_df = with_task_id(df, run_id)
    destination = destination or new_scratch_path(spark, "reports")
    if destination.startswith(JDBC_PREFIX):
        report_df = materialize(report_df)
        _insert_jdbc(report_df, destination, table, jdbc_options or {})
        return report_df
    path = f"{destination}/{table}"
    if task_id:
        # Materialize instead of reading back, since the table may have other rows with this ID.
        report_df = materialize(report_df)
    report_df.write.parquet(path, mode="append", partitionBy="task_id")
    if task_id:
        return report_df
    stored_df = spark.read.schema(report_df.schema).parquet(path)
    return stored_df.filter(F.col("task_id") == run_id).select(*report_df.columns)
