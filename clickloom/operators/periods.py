"""Match actions to many overlapping periods without duplicating the actions per period.

The period boundaries split the timeline into disjoint spans. Each action falls in exactly one span
and each period covers a contiguous range of spans, so actions are aggregated once per span and only
the aggregates are joined to the periods. Times and bounds are compared as strings. A null bound
means unbounded, and a null time only matches periods that are unbounded on both sides.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.operators.joins import salted_join
from clickloom.operators.ordered import with_running_aggregate

# Maximum number of boundaries to inline as a binary search expression. Larger sets use a join.
MAX_INLINE_CUTS = 128

_NO_TIME = -1


def _bisect_right(time: Column, boundaries: Sequence[str], offset: int = 0) -> Column:
    """Build a binary search expression counting the sorted ``boundaries`` at or before ``time``."""
    if not boundaries:
        return F.lit(offset)
    mid = len(boundaries) // 2
    left = _bisect_right(time, boundaries[:mid], offset)
    right = _bisect_right(time, boundaries[mid + 1 :], offset + mid + 1)
    return F.when(time < boundaries[mid], left).otherwise(right)


class PeriodSpans:
    """Splits ``periods`` (``condition_id``, ``start``, ``end``) into disjoint time spans."""

    def __init__(self, periods: DataFrame):
        self._periods = periods
        exclusive_end = F.concat("end", F.lit("\0"))
        boundaries = periods.select(
            F.explode(F.array("start", exclusive_end)).alias("_time")
        )
        self._cuts = boundaries.dropna().distinct()
        collected = sorted(
            row["_time"] for row in self._cuts.limit(MAX_INLINE_CUTS + 1).collect()
        )
        self._inline = collected if len(collected) <= MAX_INLINE_CUTS else None
        self._last = self._cuts.count() if self._inline is None else len(collected)

    def locate(
        self, df: DataFrame, time_col: str = "action_time", name: str = "span"
    ) -> DataFrame:
        """Add a column ``name`` with the index of the span containing each row's ``time_col``."""
        if self._inline is None:
            with_span = self._locate_by_join(df, time_col)
        else:
            with_span = df.withColumn(
                "_span", _bisect_right(F.col(time_col), self._inline)
            )
        span = F.when(F.col(time_col).isNull(), _NO_TIME).otherwise(F.col("_span"))
        return with_span.select(*df.columns, span.cast("long").alias(name))

    def ranges(self) -> DataFrame:
        """Return periods with ``first_span`` and ``last_span``, dropping any with start > end."""
        valid_periods = self._periods.filter(
            F.coalesce(F.col("start") <= F.col("end"), F.lit(True))
        )
        bounds = self.locate(
            self.locate(valid_periods, "start", "first_span"), "end", "last_span"
        )
        is_open_ended = F.col("end").isNull()
        first = F.col("first_span")
        last = F.col("last_span")
        return bounds.withColumns(
            {
                "first_span": F.when(is_open_ended, first).otherwise(
                    F.greatest(first, F.lit(0))
                ),
                "last_span": F.when(is_open_ended, self._last).otherwise(last),
            }
        )

    def coverage(self) -> DataFrame:
        """Return a ``(condition_id, span)`` row for every span that each period covers."""
        spans = F.explode(F.sequence("first_span", "last_span"))
        return self.ranges().select("condition_id", spans.alias("span"))

    def _locate_by_join(self, df: DataFrame, time_col: str) -> DataFrame:
        keyed = df.withColumn("_time", F.coalesce(time_col, F.lit("")))
        times = keyed.select("_time", F.lit(0).alias("_is_cut")).distinct()
        timeline = with_running_aggregate(
            times.unionByName(self._cuts.withColumn("_is_cut", F.lit(1))),
            [],
            ["_time", F.desc("_is_cut")],
            F.substring("_time", 1, len("yyyy-MM-dd")),
            _span=(F.sum, F.col("_is_cut")),
        )
        spans = timeline.filter(F.col("_is_cut") == 0).fillna(0, ["_span"])
        return salted_join(keyed, spans, ["_time"])
