"""Tests that approximate aggregation jobs stay within their error bounds."""

from collections import defaultdict
from datetime import timedelta
from itertools import combinations

import pytest

from clickloom.plans.ads.audiences import (
    ad_audience_overlap_approx,
    ad_reach_approx,
    estimate_reach_between,
)
from clickloom.plans.categories.visitors import category_visitors_7d_approx
from clickloom.plans.sessions.summaries import session_duration_quantiles_approx
from clickloom.sources.schemas import ACTIONS, CLICK_LOG
from tests.awkward_shop import action, generate_edge_case_tables
from tests.support import (
    add_file,
    assert_rows,
    collect_sorted_rows,
    query_specification,
    write_source,
)


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)


def assert_close_counts(estimates: dict, exact_counts: dict) -> None:
    """Assert that errors are within max(5%, 2) for 95% of keys and max(20%, 5) for all keys."""
    assert estimates.keys() == exact_counts.keys()
    errors = [
        (abs(estimates[key] - count), count) for key, count in exact_counts.items()
    ]
    assert all(error <= max(5, 0.2 * count) for error, count in errors)
    assert sum(error <= max(2, 0.05 * count) for error, count in errors) >= 0.95 * len(
        errors
    )


def test_ad_reach(spark, source, tmp_path):
    clicks = collect_sorted_rows(
        query_specification(source, "ad_clicks"), "ad_id", "day", "user_id"
    )
    users_by_ad_period = group_by_key(
        ((ad, period), user) for ad, day, user in clicks for period in (str(day), "all")
    )
    rows = collect_sorted_rows(
        ad_reach_approx(spark, source, destination=str(tmp_path))
    )
    assert all(
        count == len(users_by_ad_period[ad, period]) for ad, period, count, _ in rows
    )
    exact_counts = {key: len(set(users)) for key, users in users_by_ad_period.items()}
    assert_close_counts({row[:2]: row[3] for row in rows}, exact_counts)

    march_users_by_ad = group_by_key(
        (ad, user) for ad, day, user in clicks if "2019-03-19" <= str(day) < "2019-04"
    )
    reach_df = estimate_reach_between(
        spark.read.parquet(f"{tmp_path}/ad_reach"), "2019-03-19", "2019-03-31"
    )
    exact_counts = {ad: len(set(users)) for ad, users in march_users_by_ad.items()}
    assert_close_counts(
        dict(collect_sorted_rows(reach_df, "ad_id", "user_estimate")), exact_counts
    )


def test_audience_overlap(spark, source):
    users_by_ad = group_by_key(
        collect_sorted_rows(
            query_specification(source, "ad_clicks"), "ad_id", "user_id"
        )
    )
    top_ads = sorted(users_by_ad, key=lambda ad: (-len(users_by_ad[ad]), ad))[:20]
    rows = collect_sorted_rows(ad_audience_overlap_approx(spark, source))
    assert sorted(row[:2] for row in rows) == list(combinations(sorted(top_ads), 2))
    for ad_a, ad_b, union_estimate, overlap_estimate in rows:
        union = {*users_by_ad[ad_a], *users_by_ad[ad_b]}
        overlap = set(users_by_ad[ad_a]) & set(users_by_ad[ad_b])
        assert 0 <= overlap_estimate <= union_estimate
        assert max(
            abs(union_estimate - len(union)), abs(overlap_estimate - len(overlap))
        ) <= max(3, 0.08 * len(union))


def test_category_visitors(spark, source):
    query = "SELECT click_category_id, day, user_id FROM rows WHERE kind = 'click'"
    clicks = collect_sorted_rows(query_specification(source, "timed_actions", query))
    users_by_category_day = group_by_key((click[:2], click[2]) for click in clicks)
    exact_counts = {
        (category, day): len(
            {
                user
                for lag in range(7)
                for user in users_by_category_day.get(
                    (category, day - timedelta(lag)), ()
                )
            }
        )
        for category, day in users_by_category_day
    }
    rows = collect_sorted_rows(category_visitors_7d_approx(spark, source))
    assert all(
        count == len(users_by_category_day[category, day])
        for category, day, count, _ in rows
    )
    assert_close_counts({row[:2]: row[3] for row in rows}, exact_counts)


def test_incremental_visitor_load_uses_stored_sketches_for_prior_days(spark, tmp_path):
    for day, users in (("01", (1, 2, 3)), ("02", (3, 4))):
        action_time = f"2019-03-{day} 10:00:00"
        clicks = [
            action(user_id=user, action_time=action_time, click_category_id=5)
            for user in users
        ]
        source = write_source(tmp_path / day, user_visit_action=clicks)
        result = category_visitors_7d_approx(
            spark, source, destination=str(tmp_path / "sketches")
        )
    assert_rows(result.select("click_count", "visitor_estimate"), [(3, 3), (2, 4)])


@pytest.mark.parametrize(
    ("job", "log"),
    [(category_visitors_7d_approx, ACTIONS), (ad_reach_approx, CLICK_LOG)],
)
def test_incremental_loads_merge_late_rows_and_are_idempotent(
    spark, awkward, tmp_path, job, log
):
    rows = generate_edge_case_tables()[log]
    sources = [
        write_source(tmp_path / str(batch), **{log: rows[batch::2]})
        for batch in range(2)
    ]
    for source in (*sources, sources[0]):
        merged = collect_sorted_rows(
            job(spark, source, destination=str(tmp_path / "sketches"))
        )
    expected = collect_sorted_rows(job(spark, awkward))
    assert [row[:3] for row in merged] == [row[:3] for row in expected]
    assert_close_counts(
        *({row[:2]: row[3] for row in result} for result in (merged, expected))
    )


def test_source_allows_appends_but_other_changes_require_load_name(spark, tmp_path):
    def make_clicks(*users: int) -> list[dict]:
        action_time = "2019-03-01 10:00:00"
        return [
            action(user_id=user, action_time=action_time, click_category_id=5)
            for user in users
        ]

    def run_load(**options) -> list[tuple]:
        result = category_visitors_7d_approx(
            spark, source, destination=f"{source}/out", **options
        )
        return collect_sorted_rows(result, "click_count", "visitor_estimate")

    source = write_source(tmp_path, user_visit_action=make_clicks(1, 2))
    assert run_load() == [(2, 2)]
    add_file(tmp_path, ACTIONS, make_clicks(3))
    assert run_load() == [(3, 3)]
    (tmp_path / f"{ACTIONS}.parquet" / "0000.parquet").unlink()
    with pytest.raises(ValueError, match="Name the new load"):
        run_load()
    assert run_load(load="tuesday") == [(4, 3)]


def test_session_duration_quantiles(spark, source):
    sessions = query_specification(source, "session_summary")
    durations_by_page = group_by_key(
        collect_sorted_rows(sessions, "entry_page", "duration_seconds")
    )
    rows = collect_sorted_rows(session_duration_quantiles_approx(spark, source))
    assert {row[0]: row[1] for row in rows} == {
        page: len(durations) for page, durations in durations_by_page.items()
    }
    for page, sessions, *quantiles in rows:
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert estimate in durations_by_page[page]
            assert (
                sum(duration < estimate for duration in durations_by_page[page])
                <= (probability + 0.005) * sessions
            )
            assert (
                sum(duration <= estimate for duration in durations_by_page[page])
                >= (probability - 0.005) * sessions
            )
