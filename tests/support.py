"""Test helpers for comparing results and building small input tables."""

import json
import math
import os
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clickloom.sources.schemas import SCHEMAS
from clickloom.specs import build_specification_sql


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value


def _sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        non_floats = [
            (value is not None, value) for value in row if not isinstance(value, float)
        ]
        return [repr(non_floats), [value for value in row if isinstance(value, float)]]

    return sorted(rows, key=sort_key)


def _table(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples in a deterministic order, converting timestamps to naive UTC."""
    table = _table(result)
    column_values = [table[name].to_pylist() for name in columns or table.column_names]
    return _sort_rows(tuple(map(_normalize_value, row)) for row in zip(*column_values))


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return one == other


def assert_rows(result: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that ``result`` contains exactly the ``expected`` rows, ignoring order."""
    actual = collect_sorted_rows(result)
    expected = _sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(expected), (len(actual), len(expected))


def connect_duckdb(source: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``source``."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        path = Path(source, f"{table_name}.parquet")
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {table_name} AS SELECT * FROM '{file_pattern}'")
    return connection


def query_specification(
    source: str, spec_name: str, query: str = "SELECT * FROM rows"
) -> pa.Table:
    """Run ``query`` against the named SQL specification, which is exposed as the CTE ``rows``."""
    with connect_duckdb(source) as connection:
        return connection.sql(
            f"WITH rows AS ({build_specification_sql(spec_name)}) {query}"
        ).to_arrow_table()


def assert_matches_specification(
    result: DataFrame | pa.Table, source: str, spec_name: str
) -> None:
    """Assert that ``result`` matches the output of the SQL specification ``spec_name``."""
    actual = _table(result)
    expected = query_specification(source, spec_name)
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert_rows(actual, collect_sorted_rows(expected, *actual.column_names))


def run_concurrently(
    request: pytest.FixtureRequest, run_case: Callable
) -> Iterator[Callable]:
    """Submit ``run_case`` with the parameters of each selected test that uses the calling fixture.

    Use this as a fixture body. Small jobs leave most cores idle, so several run concurrently.
    Each test calls the yielded function to wait for its own result.
    """
    items = (
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    )
    with ThreadPoolExecutor(4) as pool:
        cases = (item.callspec.params for item in items)
        futures = {
            frozenset(case.items()): pool.submit(run_case, **case) for case in cases
        }
        yield lambda **case: futures[frozenset(case.items())].result()
        pool.shutdown(cancel_futures=True)


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]) -> Iterator[None]:
    """Temporarily override the Spark session configuration, restoring it on exit."""
    original_conf = {key: spark.conf.get(key) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def count_shuffled_rows(
    spark: SparkSession, work_dir: Path, run_job: Callable[[], object]
) -> int:
    """Count rows shuffled by ``run_job`` with auto-broadcast disabled, using an event log in ``work_dir``."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_dir = work_dir / "events"
    log_dir.mkdir()
    conf = context.getConf()
    for setting in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{setting}", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "log", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    context.addSparkListener(listener)
    try:
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
            run_job()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    with (log_dir / "log").open() as log_file:
        task_metrics = filter(
            None, (json.loads(line).get("Task Metrics") for line in log_file)
        )
        return sum(
            metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
            for metrics in task_metrics
        )


def make_df(spark: SparkSession, schema_ddl: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from a DDL schema string and row tuples."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def add_file(source: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Append a Parquet file to an input table. Modification times increase by one second per file."""
    table_dir = source / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    file_index = len(list(table_dir.iterdir()))
    staging_path = table_dir / "_unfinished"
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name])),
        staging_path,
    )
    os.utime(staging_path, (1_700_000_000 + file_index,) * 2)
    staging_path.rename(table_dir / f"{file_index:04}.parquet")


def write_source(source: Path, **tables: Iterable[dict]) -> str:
    """Write the input tables to ``source`` and return its path. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        add_file(source, table_name, tables.get(table_name, ()))
    return str(source)
