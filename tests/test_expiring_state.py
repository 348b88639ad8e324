"""Tests that jobs with expiring state limit source scans and still account for every record."""

import pytest
from pyspark.errors import StreamingQueryException

from clickloom.operators.ad_clicks import parse_clicks
from clickloom.sources.schemas import CLICK_LOG
from clickloom.sources.tables import stream_table
from clickloom.streaming.ads.ingest import ClickDeduplication
from clickloom.streaming.ads.totals import ClosedDayTotals
from clickloom.streaming.job import CATCH_UP, await_queries
from tests.awkward_shop import millis_to_datetime
from tests.support import (
    add_file,
    assert_matches_specification,
    collect_sorted_rows,
    write_source,
)

APRIL_30_MS = 1_556_582_400_000
HOUR_MS = 3_600_000


def record(record_id: int, arrival_hour: int | None, event_hour: int) -> dict:
    """Build a synthetic click with arrival and event times in hours since 2019-04-30 00:00 UTC."""
    return {
        "record_id": record_id,
        "received_at": (
            None
            if arrival_hour is None
            else millis_to_datetime(APRIL_30_MS + arrival_hour * HOUR_MS)
        ),
        "value": f"{APRIL_30_MS + event_hour * HOUR_MS} North Oslo 1 7",
    }


def make_edge_case_log() -> list[dict]:
    """Build a synthetic click log with duplicate IDs, null arrival times and malformed lines."""
    malformed_records = [
        record(9, 999, 0) | {"value": line}
        for line in (None, "", "soon North Oslo 1 7")
    ]
    return [
        record(1, 0, 0),
        record(2, 73, 0),
        record(3, None, 0),
    ] * 2 + malformed_records


def count_input_rows(spark, job, source: str) -> int:
    queries = job.start(stream_table(spark, source, CLICK_LOG))
    await_queries(queries)
    return sum(
        progress.numInputRows for query in queries for progress in query.recentProgress
    )


def write_with_file_sink(spark, job, table_name: str, source: str) -> None:
    """Write all clicks in ``source`` to the job's ``table_name`` table using Spark's file sink."""
    writer = getattr(job, table_name).writer(
        parse_clicks(stream_table(spark, source, CLICK_LOG))
    )
    checkpoint = f"{job.store}/checkpoints/{table_name}"
    await_queries(
        [CATCH_UP.apply(writer).option("checkpointLocation", checkpoint).start()]
    )


def test_deduplication_scans_log_at_most_three_times(spark, tmp_path):
    records = [record(1, 0, 0), record(2, 1, 0), record(3, 73, 0)]
    source = write_source(tmp_path, ad_click_log=records)
    job = ClickDeduplication(spark)
    assert len(records) <= count_input_rows(spark, job, source) <= 3 * len(records)
    assert_matches_specification(job.result(), source, "ad_clicks_dedup_stream")
    assert collect_sorted_rows(job.set_aside.read(), "record_id") == [(3,)]


def test_deduplication_handles_null_malformed_and_duplicate_records(spark, tmp_path):
    source = write_source(tmp_path)
    job = ClickDeduplication(spark)
    assert job.run_on(source).isEmpty() and job.set_aside.read().isEmpty()
    add_file(tmp_path, CLICK_LOG, make_edge_case_log())
    assert collect_sorted_rows(job.run_on(source), "record_id", "ad_id") == [
        (None, None),
        (1, "7"),
    ]
    assert collect_sorted_rows(job.set_aside.read(), "record_id") == [(2,), (2,)]
    assert job.rejects.read().count() == 3 and job.stragglers.read().isEmpty()

    add_file(tmp_path, CLICK_LOG, [record(4, 1, 0)])
    assert job.run_on(source).count() == 2
    assert collect_sorted_rows(job.stragglers.read(), "record_id") == [(4,)]


def test_click_expiring_at_epoch_is_late_in_first_batch(spark, tmp_path):
    records = [
        record(1, -APRIL_30_MS // HOUR_MS, -APRIL_30_MS // HOUR_MS),
        record(2, 0, 0),
    ]
    job = ClickDeduplication(spark, horizon_hours=0)
    assert collect_sorted_rows(
        job.run_on(write_source(tmp_path, ad_click_log=records)), "record_id"
    ) == [(2,)]
    assert collect_sorted_rows(job.stragglers.read(), "record_id") == [(1,)]


def test_replayed_batch_writes_side_output_exactly_once(spark, tmp_path):
    def fail_batch(batch_df) -> None:
        raise RuntimeError("stopped by the test")

    source = write_source(tmp_path, ad_click_log=[record(1, 0, 0), record(2, 73, 0)])
    failing_job = ClickDeduplication(spark)
    failing_job.clicks.subscribe(fail_batch)
    with pytest.raises(StreamingQueryException, match="stopped by the test"):
        failing_job.run_on(source)
    restarted_job = ClickDeduplication(spark, failing_job.store)
    assert collect_sorted_rows(restarted_job.run_on(source), "record_id") == [(1,)]
    assert collect_sorted_rows(restarted_job.set_aside.read(), "record_id") == [(2,)]


def test_closed_day_totals_capture_late_clicks_without_extra_scan(spark, tmp_path):
    records = [record(1, 0, 0), record(2, 25, 0), record(3, 26, 0)]
    source = write_source(tmp_path, ad_click_log=records)
    job = ClosedDayTotals(spark)
    assert len(records) <= count_input_rows(spark, job, source) <= 3 * len(records)
    assert_matches_specification(job.result(), source, "ad_totals_closed_days_stream")
    assert collect_sorted_rows(job.late_clicks.read(), "record_id") == [(3,)]


def test_closed_day_totals_handle_null_malformed_and_duplicate_records(spark, tmp_path):
    source = write_source(tmp_path)
    job = ClosedDayTotals(spark)
    assert job.run_on(source).isEmpty()
    add_file(tmp_path, CLICK_LOG, make_edge_case_log())
    counts = collect_sorted_rows(
        job.run_on(source), "ad_id", "click_count", "late_count"
    )
    assert counts == [(None, 2, 0), ("7", 2, 2)]
    assert job.rejects.read().count() == 3 and job.stragglers.read().isEmpty()


@pytest.mark.parametrize(
    ("kind", "name"),
    [(ClickDeduplication, "set_aside"), (ClosedDayTotals, "late_clicks")],
)
def test_existing_file_sink_table_resumes_with_dedicated_query(
    spark, tmp_path, kind, name
):
    source = write_source(tmp_path, ad_click_log=[record(1, 73, 0)])
    job = kind(spark)
    write_with_file_sink(spark, job, name, source)
    add_file(tmp_path, CLICK_LOG, [record(2, 74, 0), record(3, 74, 74)])
    job.run_on(source)
    assert collect_sorted_rows(getattr(job, name).read(), "record_id") == [(1,), (2,)]
    # Spark needs the same source count to resume these checkpoints: three, plus one per side table.
    offsets_df = spark.read.text(f"{job.store}/checkpoints/*/offsets/0")
    assert offsets_df.filter("value LIKE '%logOffset%'").count() == 5
