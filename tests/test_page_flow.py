"""Streaming page flow sorts each page view once and links hours via stored boundary rows."""

from collections import Counter
from itertools import pairwise

from clickloom.sources.schemas import ACTIONS
from clickloom.sources.tables import stream_table
from clickloom.streaming.shop.page_flow import LivePageFlow, page_flow_stream
from tests.awkward_shop import action
from tests.support import (
    add_file,
    assert_matches_specification,
    assert_rows,
    count_shuffled_rows,
    write_source,
)


def actions(views: list[tuple]) -> list[dict]:
    return [
        action(session_id=sid, action_time=time, page_id=page)
        for sid, time, page in views
    ]


def hop_counts(views: list[tuple]) -> list[tuple]:
    """Count all page transitions by sorting each session in full."""
    timed_views = [view for view in views if view[1] is not None]
    timed_views.sort(key=lambda view: (view[1], view[2] is not None, view[2]))
    transitions = Counter()
    for session in {sid for sid, _, _ in timed_views}:
        transitions.update(
            pairwise([*(page for sid, _, page in timed_views if sid == session), None])
        )
    return [(*transition, count) for transition, count in transitions.items()]


def test_page_views_are_shuffled_once_each_for_aggregate_write_and_sort(
    spark, tmp_path
):
    views = [
        (f"s{session}", f"2019-03-01 {hour}:{minute:02}:00", minute % 3 + 1)
        for session in range(5)
        for hour in (10, 11)
        for minute in range(60)
    ]
    source = write_source(tmp_path, user_visit_action=actions(views))

    def run() -> None:
        assert_matches_specification(
            page_flow_stream(spark, source), source, "page_flow_stream"
        )

    assert len(views) <= count_shuffled_rows(spark, tmp_path, run) < 3.5 * len(views)


def test_transition_counts_handle_late_null_and_duplicate_rows(spark, tmp_path):
    def timestamp(hour_minute: str) -> str:
        return f"2019-03-01 {hour_minute}:00"

    # The malformed timestamps are synthetic test data.
    initial = [
        ("a", timestamp("10:00"), 1),
        ("a", timestamp("10:59"), 2),
        ("a", timestamp("14:00"), 3),
    ]
    missing_session = [
        (None, timestamp("10:00"), 1),
        ("", timestamp("11:00"), 2),
        (None, timestamp("12:00"), None),
    ]
    malformed = [("a", None, 5), ("a", "", 6), (None, "soon", 2)]
    late_rows = [
        ("a", timestamp("12:00"), None),
        ("a", timestamp("12:30"), 2),
        (None, timestamp("11:00"), 2),
    ]
    boundary_rows = [
        ("a", timestamp("14:00"), 2),
        ("a", timestamp("12:59"), None),
        ("", timestamp("09:00"), 1),
    ]

    source, seen = write_source(tmp_path), []
    job = LivePageFlow(spark, f"{source}/store")
    for batch in (
        initial + missing_session + malformed,
        initial + late_rows,
        [],
        boundary_rows * 2,
    ):
        add_file(tmp_path, ACTIONS, actions(batch))
        seen += batch
        rates = job.run(stream_table(spark, source, ACTIONS))
        assert_matches_specification(rates, source, "page_flow_stream")
        assert_rows(job.hops.read(), hop_counts(seen))
