"""The skew-handling operators return the same results as their naive equivalents."""

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clickloom.functions.times import DAY, HOUR, slot
from clickloom.operators import coincidences, joins, overlap
from clickloom.operators.id_sets import (
    ID_SET_SCHEMA,
    build_id_set,
    with_id_block,
    exclude_ids,
)
from clickloom.operators.joins import (
    as_of_join,
    find_hot_keys,
    salted_join,
    with_follow_up,
)
from clickloom.operators.ordered import (
    salt,
    with_group_aggregate,
    with_lead_lag,
    with_running_aggregate,
)
from clickloom.operators.quantiles import percentile_rank, values_at_ranks
from clickloom.operators.sequences import (
    FAN_IN,
    compact_session_sequences,
    time_bucket_widths,
)
from clickloom.plans.ads.feed import find_hot_users
from clickloom.workspace import materialize
from tests.support import assert_rows, make_df, collect_sorted_rows, settings

SCHEMA = "key string, time long, value long"


def make_skewed_rows(
    seed: int, keys=("hot", "hot", "hot", "a", "b", "")
) -> list[tuple]:
    """Generate rows that are unique on (key, time), with time gaps and some null values."""
    rng = random.Random(seed)
    key_times = {(rng.choice(keys), rng.randint(-60, 400)) for _ in range(300)} | {
        ("alone", 0)
    }
    return [
        (*key_time, rng.choice((None, 1, 2, 30)))
        for key_time in sorted(key_times, key=str)
    ]


@pytest.fixture
def many_tasks(spark):
    no_coalesce_conf = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with settings(spark, {"spark.sql.shuffle.partitions": "16", **no_coalesce_conf}):
        yield


def test_lead_lag_matches_native_window(spark):
    df = make_df(spark, SCHEMA, make_skewed_rows(1, ("hot", "hot", "hot", "a", None)))
    window = Window.partitionBy("key").orderBy("time")
    expected = df.select(
        "*", F.lag("value", 3).over(window), F.lead("time").over(window)
    )
    buckets = [slot("time", 10), slot("time", 100)]
    result = with_lead_lag(
        df, ["key"], ["time"], buckets, back=("value", -3), ahead=("time", 1)
    )
    assert_rows(result, collect_sorted_rows(expected))


def test_running_aggregates_match_native_window(spark):
    df = make_df(spark, SCHEMA, make_skewed_rows(2, ("hot", "hot", "hot", "a", None)))
    window = (
        Window.partitionBy("key")
        .orderBy("time")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = df.select("*", F.sum("value").over(window), F.max("value").over(window))
    value = F.col("value")
    result = with_running_aggregate(
        df,
        ["key"],
        ["time"],
        slot("time", 7),
        total=(F.sum, value),
        high=(F.max, value),
    )
    assert_rows(result, collect_sorted_rows(expected))


def test_group_aggregates_match_native_window(spark):
    df = make_df(spark, SCHEMA, make_skewed_rows(3))
    expected = df.select("*", F.sum("value").over(Window.partitionBy("key")))
    result = with_group_aggregate(
        df, ["key"], salt("time"), total=(F.sum, F.col("value"))
    )
    assert_rows(result, collect_sorted_rows(expected))


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_salted_join_matches_native_join(spark, how):
    df = make_df(
        spark, SCHEMA, make_skewed_rows(4, ("hot", "hot", "hot", "a", "b", None))
    )
    lookup = make_df(
        spark, "key string, label string", [("hot", "x"), ("hot", "y"), ("a", "z")]
    )
    hot_keys = find_hot_keys(df, ["key"], more_than=80)
    assert len(hot_keys) == 1
    assert_rows(
        salted_join(df, lookup, ["key"], how, hot_keys),
        collect_sorted_rows(df.join(lookup, "key", how)),
    )


def test_salted_join_distributes_hot_key_by_salt_columns(spark, salting, many_tasks):
    unhashable_col = F.create_map(F.lit(1), F.lit(2)).alias("details")
    df = materialize(
        spark.range(2_000).select(F.lit("hot").alias("key"), unhashable_col, "id")
    )
    lookup = materialize(make_df(spark, "key string, label string", [("hot", "x")]))
    joined = salted_join(df, lookup, ["key"], salt_by=["id"])
    partition_sizes = Counter(
        collect_sorted_rows(joined.select(F.spark_partition_id()))
    )
    assert partition_sizes.total() == 2_000 and max(partition_sizes.values()) < 500


@pytest.mark.parametrize("operator", ["neighbours", "preceding", "aggregate", "join"])
def test_single_hot_key_is_distributed_across_partitions(
    spark, salting, many_tasks, operator
):
    df = materialize(spark.range(20_000).select(F.lit("hot").alias("key"), "id"))
    bucket = slot("id", 100)
    total = (F.sum, F.col("id"))
    result = {
        "neighbours": lambda: with_lead_lag(
            df, ["key"], ["id"], [bucket], next=("id", 1)
        ),
        "preceding": lambda: with_running_aggregate(
            df, ["key"], ["id"], bucket, total=total
        ),
        "aggregate": lambda: with_group_aggregate(df, ["key"], salt("id"), total=total),
        "join": lambda: salted_join(df, df.groupBy("key").count(), ["key"]),
    }[operator]()
    partition_sizes = Counter(
        collect_sorted_rows(result.withColumn("task", F.spark_partition_id()), "task")
    )
    assert (
        partition_sizes.total() == 20_000 and max(partition_sizes.values()) < 20_000 / 4
    )


def test_log_sampling_detects_hot_users(spark, monkeypatch):
    monkeypatch.setattr(joins, "HOT_ROWS", 10_000)
    user = F.when(F.col("id") % 3 == 0, F.lit("bot")).otherwise(
        (F.col("id") % 20).cast("string")
    )
    records = spark.range(60_000).select(
        F.col("id").alias("record_id"),
        F.timestamp_seconds("id").alias("received_at"),
        F.concat_ws(" ", "id", F.lit("north town"), user, F.lit("7")).alias("value"),
        user.alias("user_id"),
    )
    hot_users = find_hot_users(records)
    assert len(hot_users) == 1 and hot_users == find_hot_keys(records, ["user_id"])


@pytest.mark.parametrize("span", [HOUR + 1, 49 * DAY, 3_650 * DAY])
def test_time_bucket_widths_limit_merge_fan_in(span):
    widths = time_bucket_widths(span)
    assert widths[0] == HOUR
    assert all(
        wide <= FAN_IN * narrow for narrow, wide in zip(widths, [*widths[1:], span])
    )


@pytest.mark.parametrize("span", [HOUR, 400 * DAY])
def test_session_compaction_preserves_subsequences(spark, span):
    rng = random.Random(12)
    seconds = sorted(rng.sample(range(span), 150))
    pages = [index // 30 + rng.randrange(2) for index in range(len(seconds))]
    rows = [("guest", second, page, 1) for second, page in zip(seconds, pages)]
    visits = make_df(
        spark, "session_id string, second long, page_id long, copies long", rows
    )
    [compacted] = compact_session_sequences(visits, 3).collect()
    assert len(compacted["items"]) < len(pages) / 2
    assert set(combinations(compacted["items"], 3)) == set(combinations(pages, 3))


def test_follow_ups_match_range_join(spark):
    events = make_skewed_rows(5)
    follow_ups = make_skewed_rows(6)[::3]
    expected = [
        (
            key,
            time,
            value,
            any(
                key == right_key and 1 <= right_time - time <= 6
                for right_key, right_time, _ in follow_ups
            ),
        )
        for key, time, value in events
    ]
    inputs = make_df(spark, SCHEMA, events), make_df(spark, SCHEMA, follow_ups)
    assert_rows(with_follow_up(*inputs, ["key"], "time", (1, 6), "followed"), expected)


def test_as_of_join_selects_latest_then_largest_fact_within_tolerance(spark):
    events = make_skewed_rows(7)
    facts = [
        (key, time, fact)
        for key, time, _ in make_skewed_rows(8)[::4]
        for fact in (time % 3, 1)
    ]
    expected = []
    for key, time, value in events:
        if matches := [
            fact[1:] for fact in facts if fact[0] == key and 0 <= time - fact[1] <= 12
        ]:
            expected.append((key, time, value, max(matches)[1]))
    inputs = make_df(spark, SCHEMA, events), make_df(
        spark, "key string, time long, fact long", facts
    )
    assert_rows(
        as_of_join(*inputs, ["key"], "time", tolerance=12, chunk_width=5), expected
    )


def test_percentiles_are_exact_across_value_buckets(spark):
    rng = random.Random(9)
    groups = {
        size: sorted(
            rng.randint(-9, 9) * rng.choice((1, 10**5, 10**12)) for _ in range(size)
        )
        for size in (1, 2, 100, 101, 700)
    }
    counts = Counter(
        (size, value) for size, values in groups.items() for value in values
    )
    rows = [(*key, count) for key, count in counts.items()]
    histogram = make_df(spark, "key long, value long, n long", rows)
    ranks = {"p50": percentile_rank(50), "p99": percentile_rank(99)}
    expected = [
        (size, *(values[-(-size * percent // 100) - 1] for percent in (50, 99)))
        for size, values in groups.items()
    ]
    assert_rows(values_at_ranks(histogram, ["key"], "value", "n", **ranks), expected)


def test_overlaps_are_exact_when_large_groups_are_deferred(spark, salting, monkeypatch):
    monkeypatch.setattr(overlap, "SMALL_CROWD", 2)
    rng = random.Random(10)
    memberships, shared_topics = [], defaultdict(dict)
    for topic, group_size in enumerate(
        [40, 30, 30, *(rng.randint(1, 7) for _ in range(60))]
    ):
        weight = rng.choice((1, 1, 2))
        for time_bucket in range(2):
            items = sorted(rng.sample(range(40), group_size))
            memberships += [(item, topic, time_bucket, weight) for item in items]
            for pair in combinations(items, 2):
                shared_topics[pair][topic] = weight
    totals = [(*pair, sum(topics.values())) for pair, topics in shared_topics.items()]
    df = make_df(spark, "item long, topic long, moment long, weight long", memberships)
    pairs = overlap.find_overlapping_pairs(df, lambda size: F.lit(5), at=["moment"])
    assert_rows(
        pairs.select("item_a", "item_b", "overlap"),
        [row for row in totals if row[2] >= 5],
    )


def test_cooccurrence_is_exact_and_prunes_candidates_in_dense_time_buckets(
    spark, salting
):
    rng = random.Random(11)
    clicks = [*range(400)] * 8 + [1000, 1001] * 400
    memberships = {(item, rng.randrange(5), rng.randrange(100)) for item in clicks}
    groups = defaultdict(list)
    shared_topics = defaultdict(set)
    for item, topic, time_bucket in sorted(memberships):
        groups[topic, time_bucket].append(item)
    cooccurrences = [
        (pair, key[0])
        for key, items in groups.items()
        for pair in combinations(items, 2)
    ]
    for pair, topic in cooccurrences:
        shared_topics[pair].add(topic)

    df = make_df(spark, "item long, topic long, moment long", memberships)
    expected = [pair for pair, topics in shared_topics.items() if len(topics) >= 3]
    assert_rows(coincidences.find_cooccurring_pairs(df, 3), expected)
    candidate_count = coincidences.find_candidate_pairs(
        df.filter("item < 1000"), 3
    ).count()
    assert 0 < candidate_count < sum(max(pair) < 1000 for pair, _ in cooccurrences) / 10


def test_id_set_membership_is_exact(spark):
    def make_id_df(ids):
        return with_id_block(
            make_df(spark, "id long", [(value,) for value in ids]), "id"
        )

    known = [-(2**63), -1, 0, 7, 32_767, 2**63 - 1]
    unknown = [-2, 1, 8, 32_768, 32_775]
    id_set = build_id_set(
        make_id_df(known[:3]),
        build_id_set(make_id_df(known[3:]), make_df(spark, ID_SET_SCHEMA, [])),
    )
    assert_rows(
        exclude_ids(make_id_df(known + unknown), id_set).select("id"), zip(unknown)
    )
