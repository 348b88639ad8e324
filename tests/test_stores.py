"""Tests for versioned tables and the scratch workspace."""

import json
import threading
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from clickloom.sources import stores
from clickloom.sources.files import AtomicTextFile
from clickloom.sources.stores import (
    VersionedTable,
    sum_by_key,
    keep_latest,
    replace_groups,
)
from clickloom.workspace import materialize, scratch_scope, get_checkpoint_dir
from tests.support import assert_rows, make_df, settings

SCHEMA = "key string, value long"
VERSIONS = (
    [("a", 1), ("b", 2), (None, 3)],
    [],
    [("a", 5), ("c", 1)],
    [("b", -2), (None, 1)],
)


@pytest.mark.parametrize(
    ("combine", "expected"),
    [
        (None, [row for rows in VERSIONS for row in rows]),
        (keep_latest("key"), [("a", 5), ("b", -2), ("c", 1), (None, 1)]),
        (sum_by_key("key"), [("a", 6), ("c", 1), (None, 4)]),
        (replace_groups("key"), [("a", 5), ("b", -2), ("c", 1), (None, 1)]),
    ],
)
def test_compaction_preserves_merged_rows(spark, tmp_path, combine, expected):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, combine, partition_by=["key"])
    assert_rows(table.read(), [])
    for version, rows in enumerate(VERSIONS):
        table.write(version, make_df(spark, SCHEMA, rows))
    assert_rows(table.read(), expected)
    assert_rows(table.read(before=2), VERSIONS[0])
    table.compact()
    assert_rows(table.read(), expected)
    assert len(table.retired()) == len(VERSIONS)


def test_version_writes_are_idempotent_and_atomic(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, sum_by_key("key"))
    df = make_df(spark, SCHEMA, [("a", 1)])
    for version in (0, 1, 1):
        table.write(version, df)
    with pytest.raises(ValueError, match="past version 0"):
        table.write(0, df)
    with pytest.raises(Exception, match="stopped by the test"):
        failing_col = F.raise_error("stopped by the test").cast("long").alias("value")
        table.write(2, spark.range(1).select(F.lit("a").alias("key"), failing_col))
    assert table.latest_version() == 1
    assert_rows(table.read(), [("a", 2)])


def test_auto_compaction_limits_directory_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stores, "FOLD_WIDTH", 3)
    table = VersionedTable(spark, str(tmp_path), SCHEMA, sum_by_key("key"))
    for version in range(13):
        table.write(version, make_df(spark, SCHEMA, [("a", 1)]))
    manifest = json.loads((tmp_path / "_versions.json").read_text())
    assert [part["version"] for part in manifest] == [8, 11, 12]
    assert_rows(table.read(before=12), [("a", 12)])
    assert_rows(
        table.lookup(make_df(spark, "key string", [("a",), ("z",)])), [("a", 13)]
    )


@pytest.mark.parametrize("compacted_meanwhile", [False, True])
def test_background_compaction_does_not_block_writes(
    spark, tmp_path, monkeypatch, compacted_meanwhile
):
    monkeypatch.setattr(stores, "FOLD_WIDTH", 3)
    resume_event, workers = threading.Event(), []

    def blocking_combine(input_df):
        if threading.current_thread() is not threading.main_thread():
            workers.append(threading.current_thread())
            assert resume_event.wait(120)
        return sum_by_key("key")(input_df)

    table = VersionedTable(spark, str(tmp_path), SCHEMA, blocking_combine)
    table.folds_in_background = True
    df = make_df(spark, SCHEMA, [("a", 1)])
    for version in range(5):
        table.write(version, df)
    assert table.retired() == []
    assert_rows(table.read(), [("a", 5)])

    if compacted_meanwhile:
        table.compact()
    resume_event.set()
    [worker] = workers
    worker.join()
    table.write(5, df)
    manifest = json.loads((tmp_path / "_versions.json").read_text())
    assert [part["version"] for part in manifest] == (
        [4, 5] if compacted_meanwhile else [2, 3, 4, 5]
    )
    assert_rows(table.read(before=5), [("a", 5)])
    assert_rows(table.read(), [("a", 6)])


def count_scanned_rows(df) -> int:
    """Execute ``df`` and return the number of rows read by the Parquet scans in its plan."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = (leaves.apply(index) for index in range(leaves.size()))
    parquet_scans = (scan for scan in scans if "parquet" in scan.nodeName())
    return sum(scan.metrics().apply("numOutputRows").value() for scan in parquet_scans)


def test_lookup_scan_size_does_not_grow_with_table_size(spark, tmp_path):
    keys = make_df(
        spark, "key string", [(str(key),) for key in range(0, 50_000, 2_000)]
    )
    rows_scanned = []
    for size in (50_000, 500_000):
        table = VersionedTable(
            spark, f"{tmp_path}/{size}", SCHEMA, sum_by_key("key"), index=["key"]
        )
        table.write(
            0, spark.range(size, numPartitions=1).selectExpr("id AS key", "1 AS value")
        )
        assert table.lookup(keys).count() == 25
        with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            rows_scanned.append(count_scanned_rows(table.lookup(keys)))
    assert 0 < rows_scanned[1] <= 1.1 * rows_scanned[0] < 5_000


def test_file_replacement_is_atomic_for_concurrent_readers(spark, tmp_path):
    file = AtomicTextFile(spark, f"{tmp_path}/list.json")
    assert file.read() is None
    texts = [str(index) * 100 for index in range(20)]
    file.replace(texts[0])

    def replace_repeatedly() -> None:
        for text in texts:
            file.replace(text)
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        write_future = pool.submit(replace_repeatedly)
        while not write_future.done():
            assert file.read() in texts
    assert file.read() == texts[-1]


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        inner_path = Path(urlparse(materialize(outer_df).inputFiles()[0]).path)
        assert (
            inner_path.is_relative_to(urlparse(get_checkpoint_dir(spark)).path)
            and inner_path.exists()
        )
    assert not inner_path.exists()
    assert outer_df.count() == 3


def test_cluster_without_checkpoint_dir_raises_error():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
