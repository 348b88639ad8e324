"""Live page conversion rates for a funnel, with support for out-of-order actions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from clickloom.defaults import MAIN_FUNNEL
from clickloom.functions.times import parse_date_prefix
from clickloom.operators.hops import (
    STEP_KEYS,
    filter_funnel_hops,
    conversion_rates,
    count_hops,
    departures,
    action_hour_prefix,
    session_steps,
)
from clickloom.sources.schemas import ACTIONS
from clickloom.sources.stores import sum_by_key, keep_latest, replace_groups
from clickloom.sources.tables import stream_table
from clickloom.streaming.job import CATCH_UP, Pace, StreamJob, foreach_batch

_SESSION_HOUR_KEYS = ["session_id", "hour"]
_STEP_COLUMNS = [*STEP_KEYS, "copies"]


def _union_with_sign(before: DataFrame, after: DataFrame) -> DataFrame:
    return after.withColumn("sign", F.lit(1)).unionByName(
        before.withColumn("sign", F.lit(-1))
    )


def _changes_within_hours(stored_steps: DataFrame, new_steps: DataFrame) -> DataFrame:
    """Return the hop count deltas that ``new_steps`` cause within each session hour."""
    signed_steps = _union_with_sign(
        stored_steps, stored_steps.unionByName(new_steps)
    ).select("sign", *_STEP_COLUMNS)
    delta = (F.col("hop_count") * F.col("sign")).alias("hop_count")
    return departures(signed_steps, "sign", within_hours=True).select(
        "from_page", "to_page", delta
    )


def _changes_between_hours(
    stored_hours: DataFrame, updated_hours: DataFrame
) -> DataFrame:
    """Return cross-hour hop count deltas from the new first and last steps of ``updated_hours``."""
    unchanged_hours = stored_hours.join(updated_hours, _SESSION_HOUR_KEYS, "left_anti")
    signed_hours = _union_with_sign(
        stored_hours, unchanged_hours.unionByName(updated_hours)
    ).select(
        "sign",
        *_SESSION_HOUR_KEYS,
        F.element_at("ends.page_id", 1).alias("first_page"),
        F.element_at("ends.page_id", -1).alias("from_page"),
    )
    window_spec = Window.partitionBy("sign", "session_id").orderBy("hour")
    cross_hour_hops = signed_hours.withColumn(
        "to_page", F.lead("first_page").over(window_spec)
    )
    # A cross-hour hop replaces the hop to a null page that ended the earlier hour.
    return cross_hour_hops.filter(F.col("to_page").isNotNull()).selectExpr(
        "from_page", "stack(2, to_page, sign, NULL, -sign) AS (to_page, hop_count)"
    )


class LivePageFlow(StreamJob):
    """Counts all hops (page transitions). A late action between two steps splits their hop in two.

    A micro-batch can only change hops within or adjacent to the session hours it contains. The job
    reads those hours in full, but only the first and last step of those sessions' other hours, and
    writes the difference in hop counts with and without the batch. This avoids a full scan of the
    guest session, which appears in every batch.
    """

    def __init__(
        self,
        spark: SparkSession,
        store: str | None = None,
        funnel: Sequence[int] = MAIN_FUNNEL,
    ):
        super().__init__(spark, store)
        self.funnel = funnel
        self._steps = self.table(
            "steps",
            "day date, hour string, session_id string, action_time string, page_id long, "
            "copies long",
            sum_by_key("day", "hour", *STEP_KEYS),
            partition_by=["day"],
            index=_SESSION_HOUR_KEYS,
        )
        self._hours = self.table(
            "hours",
            "session_id string, hour string, ends array<struct<action_time:string, page_id:long>>",
            keep_latest(*_SESSION_HOUR_KEYS),
            index=["session_id"],
        )
        self.hops = self.table(
            "hops",
            "from_page long, to_page long, hop_count long",
            sum_by_key("from_page", "to_page"),
        )
        self.rates = self.table(
            "rates",
            "page_flow string, hop_count long, visit_count long, conversion_rate double",
            replace_groups(),
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        # Null IDs form one session. Prefixing non-null IDs keeps it distinct from an empty ID.
        session_key = F.coalesce(F.concat(F.lit("="), "session_id"), F.lit("")).alias(
            "session_id"
        )
        steps = stream.select(session_key, "action_time", "page_id").dropna(
            subset=["action_time"]
        )
        return {"hops": foreach_batch(steps, self._update)}

    def result(self) -> DataFrame:
        """Return the funnel conversion rates written by the latest micro-batch."""
        return self.rates.latest_rows()

    def _update(self, version: int, actions: DataFrame) -> None:
        day = F.coalesce(
            parse_date_prefix("action_time"), F.date_from_unix_date(F.lit(0))
        )
        steps = session_steps(actions).withColumns(
            {"hour": action_hour_prefix(), "day": day}
        )
        new_steps = self._steps.write(version, steps)
        stored_steps = self._steps.lookup(
            new_steps.select("day", *_SESSION_HOUR_KEYS), before=version
        )
        stored_hours = self._hours.lookup(
            new_steps.select("session_id"), before=version
        )

        step = F.struct("action_time", "page_id")
        boundary_steps = F.array_distinct(F.array(F.min(step), F.max(step))).alias(
            "ends"
        )
        hours = (
            stored_steps.unionByName(new_steps)
            .groupBy(*_SESSION_HOUR_KEYS)
            .agg(boundary_steps)
        )
        updated_hours = self._hours.write(version, hours)

        deltas = _changes_within_hours(stored_steps, new_steps).unionByName(
            _changes_between_hours(stored_hours, updated_hours)
        )
        self.hops.write(version, count_hops(deltas).filter(F.col("hop_count") != 0))
        self.rates.write(
            version, filter_funnel_hops(conversion_rates(self.hops.read()), self.funnel)
        )


def page_flow_stream(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    funnel: Sequence[int] = MAIN_FUNNEL,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain a funnel's page conversion rates from actions that may arrive out of order."""
    actions = stream_table(spark, source, ACTIONS, pace.max_files)
    return LivePageFlow(spark, store, funnel).run(actions, pace)
