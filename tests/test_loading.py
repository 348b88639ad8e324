"""Tests for source readers and the batch jobs that maintain persisted tables."""

from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from clickloom.plans.ads.feed import UnreadableLines, ad_line_rejects
from clickloom.plans.ads.upkeep import ad_counter_merge, ad_totals_backfill_local_day
from clickloom.plans.categories.incremental import (
    DailyCategoryCounts,
    category_daily_incremental,
    split_into_batches,
)
from clickloom.plans.categories.reports import category_totals
from clickloom.plans.warehouse.loading import actions_typed, warehouse_load
from clickloom.sources.schemas import ACTIONS, CITIES, CLICK_LOG, SchemaMismatch
from clickloom.sources.stores import VersionedTable
from clickloom.sources.tables import read_table, stream_table
from clickloom.sources.topic import as_click_log, parse_topic_options
from clickloom.streaming.shop.categories import top_categories_daily_stream
from tests.awkward_shop import action, generate_edge_case_tables, millis_to_datetime
from tests.support import (
    assert_matches_specification,
    assert_rows,
    make_df,
    collect_sorted_rows,
    query_specification,
    write_source,
)


def test_columns_are_resolved_by_name(spark, tmp_path):
    columns = {"area": ["North"], "note": [1], "city_name": ["Oslo"], "city_id": [7]}
    pq.write_table(pa.table(columns), tmp_path / "city_info.parquet")
    assert_rows(read_table(spark, str(tmp_path), CITIES), [(7, "Oslo", "North")])


def test_reads_action_log_partitioned_by_date(spark, tmp_path):
    rows = [action(date="2019-03-01"), action(date=None)]
    actions_df = read_table(
        spark, write_source(tmp_path / "flat", user_visit_action=rows), ACTIONS
    )
    actions_df.write.partitionBy("date").parquet(
        f"{tmp_path}/user_visit_action.parquet"
    )
    assert_rows(
        read_table(spark, str(tmp_path), ACTIONS), collect_sorted_rows(actions_df)
    )


def test_missing_column_or_wrong_type_raises_schema_mismatch(spark, tmp_path):
    pq.write_table(
        pa.table({"city_id": ["7"], "area": ["North"]}), tmp_path / "city_info.parquet"
    )
    with pytest.raises(
        SchemaMismatch, match="city_id is string, not bigint; city_name is missing"
    ):
        read_table(spark, str(tmp_path), CITIES)
    with pytest.raises(SchemaMismatch):
        stream_table(spark, str(tmp_path), CITIES)


def test_stream_accepts_empty_directory_but_rejects_missing_path(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        stream_table(spark, str(tmp_path), CLICK_LOG)
    (tmp_path / "ad_click_log.parquet").mkdir()
    assert stream_table(spark, str(tmp_path), CLICK_LOG).isStreaming


def test_kafka_source_defaults_to_latest_offsets_and_maps_to_click_log_schema(spark):
    assert parse_topic_options("kafka://one:9092,two:9092/ads") == {
        "kafka.bootstrap.servers": "one:9092,two:9092",
        "subscribe": "ads",
        "startingOffsets": "latest",
    }
    replay_options = parse_topic_options(
        "kafka://one:9092/ads?startingOffsets=earliest"
    )
    assert replay_options["startingOffsets"] == "earliest"
    with pytest.raises(ValueError, match="Expected kafka://"):
        parse_topic_options("kafka://one:9092")
    schema = "value binary, partition int, offset long, timestamp timestamp"
    messages_df = make_df(
        spark,
        schema,
        [
            ("北京".encode(), 0, 5, millis_to_datetime(0)),
            (None, 1, 5, millis_to_datetime(0)),
        ],
    )
    epoch = datetime(1970, 1, 1)
    assert_rows(
        as_click_log(messages_df), [(5, epoch, "北京"), (2**48 + 5, epoch, None)]
    )


def test_warehouse_load_overwrites_tables_and_jobs_read_from_catalog(
    spark, sample, awkward, capsys
):
    warehouse_load(spark, sample, database="shop")
    warehouse_load(spark, awkward, database="shop")
    assert "only showing top 100 rows" in capsys.readouterr().out
    stored_df = read_table(spark, "catalog:shop", ACTIONS)
    assert_rows(stored_df, collect_sorted_rows(read_table(spark, awkward, ACTIONS)))
    for job in (category_totals, top_categories_daily_stream):
        assert_matches_specification(job(spark, "catalog:shop"), awkward, job.__name__)


def test_typed_and_quarantined_counts_reconcile_with_source_after_rerun(
    spark, awkward, tmp_path
):
    for _ in range(2):
        typed_df = actions_typed(spark, awkward, destination=str(tmp_path))
    actions_df = read_table(spark, awkward, ACTIONS)
    quarantine_df = spark.read.parquet(f"{tmp_path}/actions/quarantine")
    assert typed_df.count() + quarantine_df.count() == actions_df.count()
    assert quarantine_df.exceptAll(actions_df).isEmpty()
    partition_df = spark.read.parquet(f"{tmp_path}/actions/typed/action_day=2019-03-10")
    assert partition_df.count() == typed_df.filter("action_day = '2019-03-10'").count()


def test_strict_parsing_fails_on_any_rejected_line(spark, awkward, tmp_path):
    with pytest.raises(UnreadableLines):
        ad_line_rejects(spark, awkward, strict=True)
    valid_records = [
        {"record_id": 1, "received_at": millis_to_datetime(0), "value": "5 a b c d"}
    ]
    assert ad_line_rejects(
        spark, write_source(tmp_path, ad_click_log=valid_records), strict=True
    ).isEmpty()


def test_daily_counts_resume_from_first_uncommitted_batch(spark, awkward, tmp_path):
    batches = split_into_batches(
        read_table(spark, awkward, ACTIONS), ["2019-03-01", "2019-04-01"]
    )
    counts = DailyCategoryCounts(spark, str(tmp_path))
    counts.apply(0, batches[0])
    with pytest.raises(ValueError, match="Load 1"):
        counts.apply(2, batches[2])
    for _ in range(2):
        result = category_daily_incremental(spark, awkward, destination=str(tmp_path))
        assert_matches_specification(result, awkward, "category_daily_incremental")


def test_overlapping_and_interrupted_merges_count_clicks_exactly_once(
    spark, awkward, tmp_path, monkeypatch
):
    tables = generate_edge_case_tables()
    destination = str(tmp_path / "merged")
    initial_source = write_source(
        tmp_path / "early", **(tables | {CLICK_LOG: tables[CLICK_LOG][:500]})
    )
    initial_rows = collect_sorted_rows(
        ad_counter_merge(spark, initial_source, destination=destination)
    )
    original_write = VersionedTable.write
    interrupted_tables = []

    def fail_on_counters_write(self, version, df):
        if self.path.endswith("counters"):
            interrupted_tables.append(self)
            raise RuntimeError("stopped by the test")
        return original_write(self, version, df)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(VersionedTable, "write", fail_on_counters_write)
        ad_counter_merge(spark, awkward, destination=destination)
    assert_rows(interrupted_tables[0].read(), initial_rows)

    initial_rows_by_key = {row[0]: row for row in initial_rows}
    expected = []
    for key, count in collect_sorted_rows(
        query_specification(awkward, "ad_counter_merge"), "counter_key", "click_count"
    ):
        _, old_count, old_action = initial_rows_by_key.get(
            key, (key, count, "inserted")
        )
        expected.append((key, count, old_action if count == old_count else "updated"))
    for _ in range(2):
        assert_rows(ad_counter_merge(spark, awkward, destination=destination), expected)


def test_backfill_overwrites_only_affected_local_days(spark, tmp_path):
    for name, offsets_ms in (("old", [-1, 0, 0]), ("new", [0])):
        lines = [
            f"{1_556_640_000_000 + offset_ms} North {name} 1 7"
            for offset_ms in offsets_ms
        ]
        records = [
            {"record_id": 1, "received_at": millis_to_datetime(0), "value": line}
            for line in lines
        ]
        source = write_source(tmp_path / name, ad_click_log=records)
        totals_df = ad_totals_backfill_local_day(
            spark, source, destination=str(tmp_path / "totals")
        )
    expected = [(date(2019, 4, 30), "old", 1), (date(2019, 5, 1), "new", 1)]
    assert_rows(totals_df.select("day", "city", "click_count"), expected)
