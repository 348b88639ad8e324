"""Ad-click jobs that depend on the order in which records arrive.

A backlog is batched so that arrival order is preserved. A live stream may still deliver records out
of order. These are never dropped: they are written to the job's ``stragglers`` table.
"""

import json
import math
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clickloom.sources.files import AtomicTextFile
from clickloom.sources.schemas import CLICK_LOG
from clickloom.sources.stores import Transform
from clickloom.sources.tables import read_stream_snapshot
from clickloom.streaming.ads.base import CLICK_SCHEMA, ClickJob
from clickloom.streaming.job import CATCH_UP, AppendTable, Pace, foreach_batch
from clickloom.workspace import cached


def _files_in_arrival_order(spark: SparkSession, source: str) -> bool:
    """Return whether each click log file's records all arrived after those in older files."""
    files = (
        read_stream_snapshot(spark, source, CLICK_LOG)
        .groupBy("file", "modified_at")
        .agg(F.min("received_at").alias("first"), F.max("received_at").alias("last"))
    )
    mtime_window = Window.partitionBy(F.lit(0)).orderBy("modified_at")
    overlaps = F.col("first") <= F.lag("last").over(mtime_window)
    same_mtime = F.col("modified_at") == F.lag("modified_at").over(mtime_window)
    return (
        files.withColumn("unordered", overlaps | same_mtime)
        .filter("unordered")
        .isEmpty()
    )


class OrderedClickJob(ClickJob):
    """A job that expects records in arrival order and saves late ones to ``stragglers``."""

    def __init__(
        self, spark: SparkSession, store: str | None = None, zone: str = "UTC"
    ):
        super().__init__(spark, store, zone)
        self.stragglers = self.table("stragglers", CLICK_SCHEMA)
        self._progress = AtomicTextFile(spark, f"{self.store}/progress.json")

    def paced_for(self, source: str, pace: Pace) -> Pace:
        """Return ``pace``, without its file limit if the source files aren't in arrival order."""
        if pace.max_files and not _files_in_arrival_order(self.spark, source):
            return replace(pace, max_files=None)
        return pace

    def run_on(self, source: str, pace: Pace = CATCH_UP) -> DataFrame:
        return super().run_on(source, self.paced_for(source, pace))

    def note_progress(
        self,
        version: int,
        clicks: DataFrame,
        position: Column,
        first: int | None,
        last: int | None,
    ) -> None:
        """Write clicks behind the high-water mark to ``stragglers``, then advance the mark.

        ``first`` and ``last`` are the minimum and maximum of ``position`` in this batch.
        """
        if first is None:
            return
        history = json.loads(self._progress.read() or "[]")
        previous = [entry for entry in history if entry["version"] < version][-1:]
        high_water_mark = previous[0]["turn"] if previous else first
        if first < high_water_mark:
            self.stragglers.write(version, clicks.filter(position < high_water_mark))
        latest = {"version": version, "turn": max(last, high_water_mark)}
        self._progress.replace(json.dumps([*previous, latest]))

    def with_expiring_state(
        self,
        clicks: DataFrame,
        condition: Column,
        expires_at: Column,
        disorder_minutes: int,
        aggregate: Transform,
        handler: Callable[[int, DataFrame], object],
        others: AppendTable | None = None,
    ) -> DataStreamWriter:
        """Aggregate the clicks matching ``condition`` and pass each batch's updates to ``handler``.

        ``aggregate`` groups by ``expires_at``, and a group's state is evicted once arrival time is
        ``disorder_minutes`` past that. Later clicks for the group go to ``stragglers``. Clicks that
        don't match go to ``others``, unless that table has its own query.

        Event time alone can't drive the watermark, because one future timestamp would expire all
        state. Spark uses the minimum of multiple watermarks, so a second one on arrival time bounds
        the first. Its branch of the plan also carries the late and non-matching clicks.
        """
        with_expiry = clicks.withColumn("expires_at", expires_at)
        # Clicks without an arrival time can't be evaluated, so they form a single all-null group.
        has_arrival_time = F.col("received_at").isNotNull()
        filtered = with_expiry.filter(condition | ~has_arrival_time).select(
            *(
                F.when(has_arrival_time, F.col(name)).alias(name)
                for name in with_expiry.columns
            )
        )
        updates = aggregate(filtered.withWatermark("expires_at", "0 seconds"))
        arrivals = with_expiry.withWatermark(
            "received_at", f"{disorder_minutes} minutes"
        )
        combined = updates.withColumn("role", F.lit("change")).unionByName(
            arrivals.withColumn(
                "role", F.when(condition, "kept").when(~condition, "other")
            ),
            allowMissingColumns=True,
        )
        write_others = others is not None and not others.has_own_query()
        if not write_others:
            # These stores' checkpoints list three stream sources and can't resume with fewer.
            empty_stream = clicks.filter(F.lit(False)).select("record_id")
            combined = combined.unionByName(empty_stream, allowMissingColumns=True)
        role = F.col("role")
        expiry = F.unix_micros("expires_at")

        def process_batch(version: int, df: DataFrame) -> None:
            if version == 1:
                # Watermarks start at the epoch, so clicks that expire after it can't be late yet.
                df = df.filter((role != "kept") | (expiry <= 0))
            df = cached(df)
            min_expiry = dict(df.groupBy(role).agg(F.min(expiry)).dropna().collect())
            # Every accepted click updates its group, so any that expire earlier were dropped.
            cutoff = min_expiry.get("change", math.inf)
            if min_expiry.get("kept", math.inf) < cutoff:
                self.stragglers.write(
                    version, df.filter((role == "kept") & (expiry < cutoff))
                )
            if write_others and "other" in min_expiry:
                others.append(version, df.filter(role == "other"))
            handler(
                version,
                df.filter(role == "change").select(updates.columns).hint("rebalance"),
            )

        return foreach_batch(combined, process_batch)
