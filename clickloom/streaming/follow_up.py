"""Match events to follow-up events across two streams, with no limit on lateness.

Spark's stream-stream join would produce every (event, follow-up) pair, in one task per key.
Instead, each side is buffered in a table by day and time slot, and a micro-batch reads only the
slots that overlap the match windows of its rows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.functions.times import to_local_date, slot
from clickloom.operators.joins import with_follow_up
from clickloom.sources.stores import sum_by_key
from clickloom.streaming.job import StreamJob
from clickloom.workspace import cached


class FollowUpMatcher:
    """Finds events that have a follow-up event with the same keys 0 to ``within_ms`` later.

    Both sides hold their event time in ``millis``, as epoch milliseconds. ``keys`` (the join keys)
    and ``extra_columns`` (additional event columns) map column names to data types.
    """

    def __init__(
        self,
        job: StreamJob,
        keys: dict[str, str],
        extra_columns: dict[str, str],
        within_ms: int,
    ):
        self._keys = list(keys)
        self._within = within_ms
        base_columns = {"day": "date", "slot": "long", **keys, "millis": "long"}
        self._identity = [*base_columns, *extra_columns]

        def to_ddl(columns: dict[str, str]) -> str:
            return ", ".join(
                f"{name} {data_type}" for name, data_type in columns.items()
            )

        table_options = {"partition_by": ["day"], "index": ["slot", self._keys[0]]}
        self._followers = job.table("followers", to_ddl(base_columns), **table_options)
        pending_schema = to_ddl(base_columns | extra_columns | {"count": "long"})
        self._waiting = job.table(
            "waiting", pending_schema, sum_by_key(*self._identity), **table_options
        )

    def match(
        self, version: int, events: DataFrame, follow_ups: DataFrame
    ) -> DataFrame:
        """Process a batch of distinct ``events``, each with a ``count``, and of ``follow_ups``.

        Returns the batch's events (``is_new``) and the pending events in slots near the new
        follow-ups, each with a ``followed`` flag. Once matched, an event is not returned again.
        """
        events = self._locate(events)
        follow_ups = self._locate(follow_ups)
        stored_follow_ups = self._followers.lookup(
            self._slots(events, self._within), before=version
        )
        pending_events = self._waiting.lookup(
            self._slots(follow_ups, -self._within), before=version
        )
        match_results = cached(
            with_follow_up(
                events.withColumn("is_new", F.lit(True)).unionByName(
                    pending_events.withColumn("is_new", F.lit(False))
                ),
                stored_follow_ups.unionByName(
                    follow_ups.select(*stored_follow_ups.columns)
                ),
                self._keys,
                "millis",
                (0, self._within),
                "followed",
            )
        )
        count_delta = (
            F.col("is_new").cast("int") - F.col("followed").cast("int")
        ) * F.col("count")
        deltas = match_results.select(*self._identity, count_delta.alias("count"))
        self._waiting.write(version, deltas.filter(F.col("count") != 0))
        self._followers.write(version, follow_ups)
        return match_results

    def waiting_between(self, start_ms: int, end_ms: int) -> DataFrame:
        """Return the still unmatched events between ``start_ms`` and ``end_ms``, inclusive."""
        day_bounds = (
            self._day(slot(F.lit(millis), self._within))
            for millis in (start_ms, end_ms)
        )
        pending_events = self._waiting.read().filter(F.col("day").between(*day_bounds))
        return pending_events.filter(F.col("millis").between(start_ms, end_ms))

    def _day(self, slot_index: Column) -> Column:
        return to_local_date(F.timestamp_millis(slot_index * self._within))

    def _locate(self, df: DataFrame) -> DataFrame:
        slot_index = slot("millis", self._within)
        return df.withColumns({"slot": slot_index, "day": self._day(slot_index)})

    def _slots(self, df: DataFrame, offset_ms: int) -> DataFrame:
        window_bounds = F.explode(F.array("millis", F.col("millis") + offset_ms))
        return self._locate(df.select(*self._keys, window_bounds.alias("millis"))).drop(
            "millis"
        )
