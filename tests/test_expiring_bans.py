"""Tests that joining bans to clicks keeps shuffle volume low regardless of ban duration."""

from datetime import UTC, datetime, timedelta

from clickloom.sources.schemas import CLICK_LOG
from clickloom.streaming.ads.expiring_bans import ad_expiring_bans_stream
from tests.support import (
    add_file,
    collect_sorted_rows,
    count_shuffled_rows,
    write_source,
)

START = datetime(2019, 4, 30, 12, tzinfo=UTC)


def make_click_records(num_users: int, hour_offsets: list[int]) -> list[dict]:
    """Build one synthetic click per user for each arrival time, given in hours after ``START``."""
    return [
        {
            "record_id": hour * num_users + user_id,
            "received_at": START + timedelta(hours=hour),
            "value": f"{int(START.timestamp()) * 1000} area city {user_id} 1",
        }
        for hour in hour_offsets
        for user_id in range(num_users)
    ]


def test_ban_replication_in_click_join_is_bounded(spark, tmp_path):
    num_users = 200
    source = write_source(
        tmp_path, ad_click_log=make_click_records(num_users, [0, 1, 23])
    )

    def run_job() -> None:
        bans_df = ad_expiring_bans_stream(spark, source, threshold=1)
        assert collect_sorted_rows(bans_df, "blocked_count") == [(2,)] * num_users

    assert num_users <= count_shuffled_rows(spark, tmp_path, run_job) < 100 * num_users


def test_active_ban_keeps_its_duration_when_ban_hours_is_reduced(spark, tmp_path):
    source = write_source(tmp_path, ad_click_log=make_click_records(1, [0]))
    options = {"store": str(tmp_path / "store"), "threshold": 1}
    ad_expiring_bans_stream(spark, source, **options)
    add_file(tmp_path, CLICK_LOG, make_click_records(1, [5, 23, 24, 25]))
    bans_df = ad_expiring_bans_stream(spark, source, ban_hours=2, **options)
    assert collect_sorted_rows(bans_df, "record_id", "blocked_count") == [
        (0, 2),
        (24, 1),
    ]
