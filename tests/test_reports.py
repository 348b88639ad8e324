"""Test the three standard reports on an action log small enough to verify by hand."""

import uuid

import pytest

from clickloom.operators import periods
from clickloom.plans.categories.reports import (
    top_categories,
    top_categories_by_condition,
    top_category_sessions,
)
from clickloom.plans.funnel.conversion import (
    page_flow_by_condition,
    page_flow_conversion,
)
from tests.awkward_shop import action
from tests.support import (
    assert_matches_specification,
    assert_rows,
    make_df,
    collect_sorted_rows,
    write_source,
)

# Derby runs embedded in the test JVM, so it starts no server and opens no port.
JDBC_URL = "jdbc:derby:memory:reports;create=true"

COLUMNS = (
    "session_id",
    "page_id",
    "action_time",
    "click_category_id",
    "order_category_ids",
    "pay_category_ids",
)
ACTION_ROWS = (
    ("s1", 1, "2019-03-01 10:00:00", 1, None, None),
    ("s1", 2, "2019-03-01 10:01:00", 1, None, None),
    ("s1", 3, "2019-03-01 10:02:00", -1, "1,2", None),
    ("s1", 4, "2019-03-01 10:03:00", -1, None, "1,2"),
    # Page 9 breaks the 1 -> 2 transition. In the last row, order takes precedence over payment.
    ("s2", 1, "2019-03-02 09:00:00", 2, None, None),
    ("s2", 9, "2019-03-02 09:01:00", -1, None, None),
    ("s2", 2, "2019-03-02 09:02:00", 2, None, None),
    ("s2", 2, "2019-03-02 09:03:00", -1, "2,2,3,", "4"),
    # Two rows with the same timestamp. In the first, click takes precedence over order.
    ("s_3", 1, "2019-03-03 08:00:00", 1, "4", None),
    ("s_3", 2, "2019-03-03 08:00:00", 2, None, None),
    # s4 spans the start of March, and the date-only end bound excludes s5.
    ("s4", 1, "2019-02-28 23:59:59", 5, None, None),
    ("s4", 2, "2019-03-01 00:00:00", -1, None, "3"),
    ("s5", 1, "2019-03-31 00:00:00", 5, None, None),
)


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    rows = [action(**dict(zip(COLUMNS, row))) for row in ACTION_ROWS]
    return write_source(tmp_path_factory.mktemp("shop"), user_visit_action=rows)


def test_top_categories(spark, shop):
    expected = [("2", 3, 3, 1), ("1", 3, 1, 1), ("3", 0, 1, 1)]
    assert_rows(top_categories(spark, shop).drop("task_id"), expected)


def test_top_category_sessions(spark, shop):
    expected = [("1", "s1", 2), ("1", "s_3", 1), ("2", "s2", 2), ("2", "s_3", 1)]
    assert_rows(top_category_sessions(spark, shop).drop("task_id"), expected)
    limited = top_category_sessions(
        spark, shop, category_limit=1, session_limit=1, task_id="007"
    )
    assert_rows(limited, [("007", "2", "s2", 2)])


@pytest.mark.parametrize(
    ("funnel", "expected"),
    [
        ([1, 2, 3, 4, 5], [("1-2", 2 / 3), ("2-3", 1 / 5), ("3-4", 1.0)]),
        ([1, 2, 1, 2, 2], [("1-2", 2 / 3), ("2-2", 1 / 5)]),
        ([1], []),
    ],
)
def test_page_flow_conversion(spark, shop, funnel, expected):
    assert_rows(
        page_flow_conversion(spark, shop, funnel=funnel).drop("task_id"), expected
    )


@pytest.mark.parametrize(
    ("start", "end", "expected"),
    [
        (None, "2019-03-01", [("5", 1, 0, 0)]),
        (" ", "2019-03-01 00:00:00", [("5", 1, 0, 0), ("3", 0, 0, 1)]),
        ("2019-03-31", "", [("5", 1, 0, 0)]),
        ("2019-03-20", "2019-03-05", []),
    ],
)
def test_period_bounds_are_optional(spark, shop, start, end, expected):
    assert_rows(
        top_categories(spark, shop, start=start, end=end).drop("task_id"), expected
    )


def test_ties_at_limit_are_broken_lexicographically_by_id(spark, tmp_path):
    clicks = [action(click_category_id=category) for category in range(1, 12)]
    source = write_source(tmp_path, user_visit_action=clicks)
    top_ids = collect_sorted_rows(
        top_categories(spark, source, start=None, end=None), "category_id"
    )
    assert len(top_ids) == 10 and ("9",) not in top_ids


def test_parquet_sink_preserves_previous_runs(spark, shop, tmp_path):
    [(first_task_id,)] = set(
        collect_sorted_rows(
            top_categories(spark, shop, destination=str(tmp_path)), "task_id"
        )
    )
    assert uuid.UUID(first_task_id)
    rerun_kwargs = {"limit": 1, "destination": str(tmp_path), "task_id": "re/used"}
    assert [top_categories(spark, shop, **rerun_kwargs).count() for _ in range(2)] == [
        1,
        1,
    ]
    assert (
        top_categories(
            spark, shop, start="2030-01-01", end=None, **rerun_kwargs
        ).count()
        == 0
    )
    stored = spark.read.parquet(str(tmp_path / "category_top10"))
    assert_rows(stored.groupBy("task_id").count(), [(first_task_id, 3), ("re/used", 2)])


def test_jdbc_sink_preserves_previous_runs(spark, shop):
    options = {"createTableColumnTypes": "task_id VARCHAR(36), page_flow VARCHAR(41)"}
    for task_id in ("monday", "tuesday"):
        page_flow_conversion(
            spark,
            shop,
            funnel=[3, 4],
            destination=JDBC_URL,
            task_id=task_id,
            jdbc_options=options,
        )
    stored = spark.read.jdbc(JDBC_URL, "page_flow_conversion")
    assert_rows(stored, [("monday", "3-4", 1.0), ("tuesday", "3-4", 1.0)])


def test_jdbc_sink_preserves_existing_column_names(spark, shop):
    legacy_df = make_df(
        spark, "run string, cat string, a long, b long, c long", [("old", "9", 1, 1, 1)]
    )
    legacy_df.write.jdbc(JDBC_URL, "legacy")
    top_categories(
        spark, shop, limit=1, destination=JDBC_URL, table="legacy", task_id="new"
    )
    assert_rows(
        spark.read.jdbc(JDBC_URL, "legacy"),
        [("old", "9", 1, 1, 1), ("new", "2", 3, 3, 1)],
    )


def test_invalid_conditions_are_recorded_with_skip_reason(spark, awkward, tmp_path):
    page_flow_by_condition(spark, awkward, destination=str(tmp_path))
    expected = [(condition_id, "unreadable_funnel") for condition_id in (5, 7)]
    expected += [
        (condition_id, "unreadable_parameters") for condition_id in range(9, 14)
    ]
    assert_rows(
        spark.read.parquet(f"{tmp_path}/skipped_conditions").drop("params"), expected
    )


@pytest.mark.parametrize("job", [top_categories_by_condition, page_flow_by_condition])
def test_reports_match_when_conditions_exceed_inline_limit(
    spark, awkward, monkeypatch, job
):
    monkeypatch.setattr(periods, "MAX_INLINE_CUTS", 2)
    assert_matches_specification(job(spark, awkward), awkward, job.__name__)
