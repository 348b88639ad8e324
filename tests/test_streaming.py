"""Streaming jobs give the same results across batches, stops and replays."""

import shutil
import time
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext
from datetime import date, timedelta
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException

from clickloom.jobs import discover_jobs
from clickloom.sources.schemas import ACTIONS, BLACKLIST, CLICK_COUNTERS, CLICK_LOG
from clickloom.sources.stores import VersionedTable
from clickloom.sources.tables import stream_table
from clickloom.streaming.ads import service
from clickloom.streaming.ads.expiring_bans import ExpiringBans, ad_expiring_bans_stream
from clickloom.streaming.ads.guard import ClickGuard, GuardedTotals
from clickloom.streaming.ads.increments import CounterIncrements
from clickloom.streaming.ads.ingest import ClickDeduplication, ClickIngest
from clickloom.streaming.ads.runs import ad_click_runs_stream
from clickloom.streaming.ads.service import AdService, ad_live_topic_service
from clickloom.streaming.ads.totals import CityTotals, ClosedDayTotals
from clickloom.streaming.ads.watch import HeavyClickerWatch, ad_heavy_clicker_blacklist
from clickloom.streaming.job import Pace, await_queries
from clickloom.streaming.shop.unpaid_orders import unpaid_order_alerts_stream
from tests import brute_force
from tests.awkward_shop import action, generate_edge_case_tables, millis_to_datetime
from tests.support import (
    add_file,
    assert_matches_specification,
    assert_rows,
    collect_sorted_rows,
    run_concurrently,
    write_source,
)

STREAM_JOBS = {
    name: job
    for name, job in discover_jobs().items()
    if ".streaming." in job.__module__
}

APRIL_30_MS = 1_556_582_400_000
HOUR_MS = 3_600_000


def record(received: int, sent: int, rest: str = "North Oslo 1 7") -> dict:
    """A click record, with both times in milliseconds from the start of 30 April 2019."""
    line = f"{APRIL_30_MS + sent} {rest}"
    return {
        "record_id": received,
        "received_at": millis_to_datetime(APRIL_30_MS + received),
        "value": line,
    }


def write_source_incrementally(folder: Path, count: int) -> Iterator[str]:
    """A source that gains another part of both awkward logs at each step."""
    tables = generate_edge_case_tables()
    source = write_source(folder, **(tables | {ACTIONS: [], CLICK_LOG: []}))
    for part in range(count):
        for log in (ACTIONS, CLICK_LOG):
            size = len(tables[log])
            add_file(
                folder,
                log,
                tables[log][part * size // count : (part + 1) * size // count],
            )
        yield source


@pytest.fixture(scope="module")
def stop_after_writing():
    """A context in which a job must fail, as soon as a batch has written the table at a path."""
    doomed, write = set(), VersionedTable.write

    def write_and_stop(self, version, rows):
        written = write(self, version, rows)
        if self.path in doomed:
            raise RuntimeError("stopped by the test")
        return written

    @contextmanager
    def stopping(path: str):
        doomed.add(path)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            yield
        doomed.remove(path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(VersionedTable, "write", write_and_stop)
        yield stopping


# Where a job is interrupted: between the tables of a batch, or after its last one.
STOPS = {
    "ad_click_conversion_stream": "followers",
    "ad_click_runs_stream": "runs",
    "ad_clicks_dedup_stream": "clicks",
    "ad_daily_city_totals": "totals",
    "ad_expiring_bans_stream": "bans",
    "ad_guard_blacklist": "counters",
    "ad_guard_counters": "blacklist",
    "ad_heavy_clicker_blacklist": "blacklist",
    "page_flow_stream": "hours",
    "top_ads_by_area_stream": "leaderboard",
    "unpaid_order_alerts_stream": "waiting",
}


@pytest.fixture(scope="module")
def interrupted_runs(request, spark, tmp_path_factory, stop_after_writing):
    home = tmp_path_factory.mktemp("interrupted")

    def run(name: str) -> pa.Table:
        job = STREAM_JOBS[name]
        store = f"{home}/{name}/store"
        for number, source in enumerate(write_source_incrementally(home / name, 3)):
            stops = number == 1 and name in STOPS
            with (
                stop_after_writing(f"{store}/{STOPS[name]}") if stops else nullcontext()
            ):
                result = job(spark, source, store=store)
        return result.toArrow()

    yield from run_concurrently(request, run)


def assert_as_expected(result: pa.Table, source: str, name: str) -> None:
    if name == "ad_expiring_bans_stream":
        assert_rows(result, brute_force.expiring_bans(source))
    else:
        assert_matches_specification(result, source, name)


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_batches_restarts_and_a_replay_change_nothing(interrupted_runs, awkward, name):
    assert_as_expected(interrupted_runs(name=name), awkward, name)


ORDERED_JOBS = (
    "ad_clicks_dedup_stream",
    "ad_expiring_bans_stream",
    "ad_guard_blacklist",
    "ad_guard_counters",
    "ad_guarded_totals_stream",
    "ad_totals_closed_days_stream",
)


@pytest.fixture(scope="module")
def interleaved_runs(request, spark, tmp_path_factory):
    """Runs over a log that was exported as a file per partition of the topic."""
    folder = tmp_path_factory.mktemp("interleaved")
    tables = generate_edge_case_tables()
    source = write_source(folder, **(tables | {CLICK_LOG: []}))
    for part in range(4):
        add_file(folder, CLICK_LOG, tables[CLICK_LOG][part::4])
    yield from run_concurrently(
        request,
        lambda name: STREAM_JOBS[name](spark, source, pace=Pace(max_files=1)).toArrow(),
    )


@pytest.mark.parametrize("name", ORDERED_JOBS)
def test_interleaved_files_change_nothing(interleaved_runs, awkward, name):
    assert_as_expected(interleaved_runs(name=name), awkward, name)


def test_files_in_order_of_arrival_stay_batches_of_their_own(spark, tmp_path):
    source = write_source(tmp_path, ad_click_log=[record(0, 0)])
    add_file(tmp_path, CLICK_LOG, [record(1, 1)])
    assert ClickGuard(spark).paced_for(source, Pace(max_files=1)).max_files == 1


@pytest.fixture(scope="module")
def straggling_runs(request, spark, tmp_path_factory):
    home = tmp_path_factory.mktemp("straggling")

    def run(kind: type, clicks: int):
        folder = home / kind.__name__
        source = write_source(
            folder, ad_click_log=[record(0, 0), record(99 * HOUR_MS, 99 * HOUR_MS)]
        )
        job = kind(spark, f"{source}/store")
        job.run_on(source)
        add_file(
            folder, CLICK_LOG, [record(7, 7), record(100 * HOUR_MS, 100 * HOUR_MS)]
        )
        return job.run_on(source).toPandas(), collect_sorted_rows(
            job.stragglers.read(), "record_id"
        )

    yield from run_concurrently(request, run)


@pytest.mark.parametrize(
    ("kind", "clicks"),
    [
        (ClosedDayTotals, 4),
        (ClickDeduplication, 3),
        (GuardedTotals, 4),
        (ExpiringBans, 0),
    ],
)
def test_a_live_record_out_of_turn_is_reported(straggling_runs, kind, clicks):
    result, stragglers = straggling_runs(kind=kind, clicks=clicks)
    assert stragglers == [(7,)]
    assert (
        result.click_count.sum() if "click_count" in result else len(result)
    ) == clicks


def test_a_store_without_its_checkpoint_is_refused(spark, tmp_path):
    source = write_source(tmp_path, ad_click_log=[record(0, 0)])
    job = CityTotals(spark, f"{source}/store")
    job.run_on(source)
    shutil.rmtree(tmp_path / "store" / "checkpoints")
    with pytest.raises(ValueError, match="lost the checkpoint"):
        job.run_on(source)


def test_a_ban_added_to_the_source_applies_from_the_next_batch(spark, tmp_path):
    source = write_source(tmp_path, ad_click_log=[record(0, 0)])
    guard = ClickGuard(spark, f"{source}/store").open_from(source)
    guard.run_on(source)
    add_file(tmp_path, BLACKLIST, [{"user_id": "1"}])
    add_file(tmp_path, CLICK_LOG, [record(HOUR_MS, 0)])
    assert_rows(guard.run_on(source), [("1", None)])
    assert collect_sorted_rows(guard.all_counters(), "click_count") == [(1,)]


def test_the_guard_ends_as_if_it_had_run_every_five_seconds(spark, awkward, salting):
    tables = generate_edge_case_tables()
    opening = {row["counter_key"]: row["click_count"] for row in tables[CLICK_COUNTERS]}
    listed = {row["user_id"] for row in tables[BLACKLIST]}
    blacklist, counters = brute_force.guard(awkward, listed, opening)
    assert "11" in blacklist and "1" not in blacklist

    guard = ClickGuard(spark).open_from(awkward)
    assert_rows(guard.run_on(awkward), blacklist.items())
    grown = [("_".join(map(str, key)), count) for key, count in counters.items()]
    untouched = [
        (key, count) for key, count in opening.items() if key not in dict(grown)
    ]
    assert_rows(guard.all_counters(), grown + untouched)
    assert_matches_specification(guard.rejects.read(), awkward, "ad_line_rejects")


def test_a_banning_tick_that_two_batches_share_counts_in_full(
    spark, tmp_path, stop_after_writing
):
    source = write_source(
        tmp_path, ad_click_log=[record(at, at) for at in (0, 1000, 5000)]
    )
    guard = GuardedTotals(spark, str(tmp_path / "store"), threshold=3).open_from(source)
    guard.run_on(source)
    later = [
        record(9999, 9999),
        record(10_000, 10_000),
        *[record(10_001, 0, "East Riga 2 7")] * 3,
    ]
    add_file(tmp_path, CLICK_LOG, later)

    with stop_after_writing(guard.totals.path):
        guard.run_on(source)
    assert collect_sorted_rows(guard.result(), "city", "click_count") == [("Oslo", 3)]
    assert collect_sorted_rows(guard.settled(guard.blacklist), "user_id") == [("1",)]

    assert collect_sorted_rows(guard.run_on(source), "city", "click_count") == [
        ("Oslo", 4),
        ("Riga", 3),
    ]


def test_the_watch_list_takes_fifty_one_clicks_on_one_ad_in_one_local_day(
    spark, tmp_path
):
    def clicks(user: int, ad: int, count: int, hour: int = 0) -> list[dict]:
        return [record(0, hour * HOUR_MS, f"North Oslo {user} {ad}")] * count

    log = clicks(5, 1, 50) + clicks(6, 1, 51) + clicks(1, 12, 30) + clicks(11, 2, 30)
    log += clicks(7, 1, 30, hour=17) + clicks(7, 1, 30, hour=25)
    source = write_source(tmp_path, ad_click_log=log)
    result = ad_heavy_clicker_blacklist(spark, source, zone="Asia/Shanghai")
    assert_rows(result, [("6", True), ("7", True)])


@pytest.mark.parametrize(("tables", "threshold"), [("sample", 100), ("awkward", 3)])
def test_expiring_bans_match_a_click_by_click_run(
    spark, request, salting, tables, threshold
):
    source = request.getfixturevalue(tables)
    expected = brute_force.expiring_bans(source, threshold)
    assert len(expected) > len({ban[1] for ban in expected})
    assert_rows(ad_expiring_bans_stream(spark, source, threshold=threshold), expected)


def catch_up(spark, job, source: str) -> int:
    """Run ``job`` on the click log, and return the number of rows left in its state."""
    queries = list(job.start(stream_table(spark, source, CLICK_LOG)))
    await_queries(queries)
    states = (state for query in queries for state in query.lastProgress.stateOperators)
    return sum(state.numRowsTotal for state in states)


def test_a_day_closes_by_arrival_and_not_by_a_click_from_the_future(spark, tmp_path):
    source = write_source(
        tmp_path, ad_click_log=[record(0, 0), record(1, 240 * HOUR_MS)]
    )
    job = ClosedDayTotals(spark, str(tmp_path / "store"))
    assert catch_up(spark, job, source) == 2

    arrivals = [
        record(26 * HOUR_MS - 1, 5),
        record(26 * HOUR_MS, 6),
        record(30 * HOUR_MS, 240 * HOUR_MS),
    ]
    add_file(tmp_path, CLICK_LOG, arrivals)
    assert catch_up(spark, job, source) == 1
    expected = [(date(2019, 4, 30), 2, 1), (date(2019, 5, 10), 2, 0)]
    assert_rows(job.result().select("day", "click_count", "late_count"), expected)


def test_a_click_is_forgotten_once_no_copy_of_it_can_count(spark, tmp_path):
    source = write_source(
        tmp_path, ad_click_log=[record(0, 0), record(1, 240 * HOUR_MS)]
    )
    job = ClickDeduplication(spark, str(tmp_path / "store"))
    assert catch_up(spark, job, source) == 2

    copies = [
        record(72 * HOUR_MS, 0),
        record(72 * HOUR_MS + 1, 0),
        record(200 * HOUR_MS, 240 * HOUR_MS),
    ]
    add_file(tmp_path, CLICK_LOG, copies)
    assert catch_up(spark, job, source) == 1
    assert collect_sorted_rows(job.result(), "record_id") == [(0,), (1,)]
    assert collect_sorted_rows(job.set_aside.read(), "record_id") == [
        (72 * HOUR_MS + 1,)
    ]


def test_the_watch_list_can_let_go_of_old_days(spark, tmp_path):
    source = write_source(
        tmp_path, ad_click_log=[record(0, 0), record(1, 0, "North Oslo 2 7")]
    )
    job = HeavyClickerWatch(spark, str(tmp_path / "store"), threshold=2, keep_hours=24)
    assert catch_up(spark, job, source) == 2

    add_file(
        tmp_path,
        CLICK_LOG,
        [record(47 * HOUR_MS, 5), record(50 * HOUR_MS, 5, "North Oslo 2 7")],
    )
    assert catch_up(spark, job, source) == 0
    assert_rows(job.result(), [("1", True)])
    assert collect_sorted_rows(job.late_clicks.read(), "user_id") == [("2",)]


def test_a_late_click_merges_two_runs(spark, tmp_path):
    source = write_source(tmp_path, ad_click_log=[record(0, 0), record(1, 600_000)])
    options = {"store": str(tmp_path / "store"), "min_clicks": 1}
    assert ad_click_runs_stream(spark, source, **options).count() == 2
    add_file(tmp_path, CLICK_LOG, [record(99 * HOUR_MS, 300_000, "North Oslo 1 8")])
    [(_, first, last, clicks, ads)] = collect_sorted_rows(
        ad_click_runs_stream(spark, source, **options)
    )
    assert (last - first, clicks, ads) == (timedelta(minutes=10), 3, 2)


def test_an_alert_ripens_and_is_withdrawn_by_a_payment_that_arrives_late(
    spark, tmp_path
):
    steps = (
        ("10:00:00", {"order_category_ids": "1", "order_product_ids": "7"}, 0),
        ("10:30:00", {}, 0),
        ("10:30:01", {}, 1),
        ("10:30:00", {"pay_category_ids": "1", "pay_product_ids": "7"}, 0),
    )
    source = write_source(tmp_path)
    for clock, fields, alerts in steps:
        add_file(
            tmp_path, ACTIONS, [action(action_time=f"2019-03-01 {clock}", **fields)]
        )
        assert (
            unpaid_order_alerts_stream(spark, source, store=f"{source}/store").count()
            == alerts
        )


def test_one_day_of_ingested_clicks_can_be_read_alone(spark, tmp_path):
    job = ClickIngest(spark, str(tmp_path / "store"))
    job.run_on(
        write_source(tmp_path, ad_click_log=[record(0, 0), record(1, 24 * HOUR_MS)])
    )
    one_day = spark.read.parquet(f"{job.clicks.path}/day=2019-05-01")
    assert collect_sorted_rows(one_day, "record_id") == [(1,)]


def test_the_files_of_an_ingested_batch_do_not_grow_with_its_input_files(
    spark, tmp_path
):
    for number in range(8):
        add_file(
            tmp_path, CLICK_LOG, [record(number, 0), record(10 + number, 24 * HOUR_MS)]
        )
    assert (
        len(ClickIngest(spark, f"{tmp_path}/store").run_on(str(tmp_path)).inputFiles())
        == 2
    )


def test_folding_increments_retires_them_and_keeps_every_total(spark, tmp_path):
    job = CounterIncrements(spark, str(tmp_path / "store"))
    for source in write_source_incrementally(tmp_path, 2):
        job.run_on(source)
    job.fold_before("2019-03-20 00:00")
    assert len(job.increments.retired()) == 2
    job.fold_before("2019-04-07 00:00")
    job.fold_before("2019-04-07 00:00")
    assert_matches_specification(job.result(), source, "ad_store_compaction")
    assert_matches_specification(job.counters(), source, "ad_user_daily_counts")


def test_a_following_job_picks_up_new_files_until_it_is_stopped(spark, tmp_path):
    source = write_source(tmp_path)
    job = CityTotals(spark, str(tmp_path / "store"))
    live = Pace(follow=True, interval_seconds=1)
    queries = list(job.start(stream_table(spark, source, CLICK_LOG), live))
    try:
        for clicks in (1, 2):
            add_file(tmp_path, CLICK_LOG, [record(clicks, clicks)])
            deadline = time.monotonic() + 60
            while collect_sorted_rows(job.result(), "click_count") != [(clicks,)]:
                assert time.monotonic() < deadline
                time.sleep(0.2)
        assert all(query.isActive for query in queries)
    finally:
        for query in queries:
            query.stop()


def make_fake_redis(journal: Path) -> type:
    journal.touch()

    class Client:
        """Stands in for a Redis connection, and notes its commands in a file."""

        def __enter__(self):
            return self

        def __exit__(self, *error):
            return False

        def pipeline(self, transaction):
            self.commands = []
            return self

        def hset(self, key, field, value):
            self.commands.append(f"{key}\t{field}\t{value}\n")

        def sadd(self, key, member):
            self.hset(key, member, None)

        def execute(self):
            with open(journal, "ab", buffering=0) as file:
                file.write("".join(self.commands).encode())

        def sscan_iter(self, key, count):
            return [field.encode() for name, field in self.content() if name == key]

        @staticmethod
        def content() -> dict:
            commands = (
                line.split("\t") for line in journal.read_text("utf-8").splitlines()
            )
            latest = {(key, field): value for key, field, value in commands}
            return {
                entry: value for entry, value in latest.items() if value != "removed"
            }

    return Client


def run_ad_service(spark, source: str, client: type, **options) -> AdService:
    jobs = AdService(spark, f"{source}/store", **options)
    jobs.open_from(source)
    jobs.publish_to(client)
    await_queries(jobs.start(stream_table(spark, source, CLICK_LOG)))
    return jobs


def test_the_service_publishes_every_batch_to_the_key_value_store(spark, tmp_path):
    client = make_fake_redis(tmp_path / "commands.txt")
    for source in write_source_incrementally(tmp_path, 2):
        jobs = run_ad_service(spark, source, client)
    entries = collect_sorted_rows(jobs.entries())
    assert client.content() == {
        (key, field): str(value) for key, field, value in entries
    }
    opening = generate_edge_case_tables()[CLICK_COUNTERS]
    assert {(service.COUNTERS_KEY, row["counter_key"]) for row in opening} <= set(
        client.content()
    )


def test_both_detectors_and_outside_changes_share_one_blacklist(spark, tmp_path):
    def clicks(hour: int, *users: int) -> list[dict]:
        return [
            record(hour * HOUR_MS, 0, f"North Oslo {user} {hour}") for user in users
        ]

    journal = tmp_path / "commands.txt"
    options = {"ban_threshold": 3, "watch_threshold": 2}
    client = make_fake_redis(journal)
    source = write_source(tmp_path, ad_click_log=clicks(1, 1, 1, 2, 2, 2))
    run_ad_service(spark, source, client, ban_watched=True, **options)
    assert sorted(client().sscan_iter("blacklist", 10)) == [b"1", b"2"]

    with journal.open("a") as commands:
        commands.write("blacklist\t2\tremoved\nblacklist\t3\tNone\n")
    add_file(tmp_path, CLICK_LOG, clicks(2, 1, 2, 3, 4))
    guard = run_ad_service(spark, source, client, ban_watched=True, **options).guard
    assert collect_sorted_rows(
        guard.grown_counters().where("ad_id = '2'"), "user_id"
    ) == [("2",), ("4",)]
    assert collect_sorted_rows(guard.result(), "user_id") == [("1",), ("3",)]


@pytest.mark.parametrize("until_caught_up", [False, True])
def test_the_service_follows_a_topic_unless_told_to_stop(
    spark, monkeypatch, until_caught_up
):
    paces = []
    monkeypatch.setattr(service, "stream_table", lambda *address: None)
    monkeypatch.setattr(
        AdService, "start", lambda self, records, pace: paces.append(pace) or []
    )
    ad_live_topic_service(
        spark, "kafka://broker.invalid/clicks", until_caught_up=until_caught_up
    )
    assert paces == [Pace(follow=not until_caught_up)]
