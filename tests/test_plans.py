"""Check the physical plan properties that the main jobs rely on at scale."""

import re

from pyspark.sql import DataFrame

from clickloom.operators.actions import filter_by_period
from clickloom.operators.categories import (
    count_category_actions,
    hottest,
    top_sessions_for_top_categories,
)
from clickloom.operators.hops import funnel_conversion
from clickloom.plans.warehouse.quality import action_quality_report
from clickloom.sources.schemas import ACTIONS
from clickloom.sources.tables import read_table


def get_final_plan(df: DataFrame, capsys) -> str:
    """Execute ``df`` and return its final physical plan, including adaptive execution changes."""
    df.collect()
    df.explain()
    plan = capsys.readouterr().out.split("== Initial Plan ==")[0]
    assert not re.search("Python|CartesianProduct|NestedLoopJoin", plan)
    return plan


def read_march_actions(spark, source: str) -> DataFrame:
    return filter_by_period(
        read_table(spark, source, ACTIONS), "2019-03-01", "2019-03-31"
    )


def test_category_ranking_uses_one_pruned_scan_and_one_shuffle(spark, sample, capsys):
    plan = get_final_plan(
        hottest(count_category_actions(read_march_actions(spark, sample)), 10), capsys
    )
    assert plan.count("FileScan") == 1 and plan.count("Exchange") == 1
    assert "GreaterThanOrEqual(action_time,2019-03-01)" in plan
    assert "session_id" not in plan and "TakeOrderedAndProject" in plan


def test_top_sessions_limit_is_applied_before_shuffle(spark, sample, capsys):
    plan = get_final_plan(
        top_sessions_for_top_categories(read_march_actions(spark, sample), 10, 10),
        capsys,
    )
    assert re.search(r"WindowGroupLimit .* 10, Partial", plan)
    assert re.search(r"BroadcastHashJoin .* LeftSemi", plan)


def test_funnel_scans_once_and_sorts_only_hour_boundaries_by_session(
    spark, sample, capsys
):
    plan = get_final_plan(
        funnel_conversion(read_march_actions(spark, sample), [1, 2, 3]), capsys
    )
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan
    [exchange_input] = re.split(
        r"Exchange hashpartitioning\(session_id#\d+, \d+\)", plan
    )[1:]
    assert exchange_input.index("Filter") < exchange_input.index("Window")


def test_quality_report_scans_action_log_once(spark, sample, capsys):
    assert (
        get_final_plan(action_quality_report(spark, sample), capsys).count(
            f"{ACTIONS}.parquet"
        )
        == 1
    )
