"""Daily category counts, updated incrementally in batches."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.operators.actions import with_event_time
from clickloom.operators.categories import count_category_actions
from clickloom.sources.schemas import ACTIONS
from clickloom.sources.stores import VersionedTable, sum_by_key
from clickloom.sources.tables import read_table
from clickloom.workspace import resolve_output_path


class DailyCategoryCounts:
    """A persistent table of click, order and payment counts by event date and category."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(
            spark,
            path,
            "action_day date, category_id string, click_count long, order_count long, "
            "pay_count long",
            sum_by_key("action_day", "category_id"),
        )

    def apply(self, batch_id: int, actions: DataFrame) -> None:
        """Merge a batch unless it was already applied. Batch IDs must be sequential from 0."""
        next_batch_id = self._table.latest_version() + 1
        if batch_id > next_batch_id:
            raise ValueError(
                f"Load {next_batch_id} has to be applied before load {batch_id}."
            )
        if batch_id == next_batch_id:
            counts = count_category_actions(
                with_event_time(actions), F.col("day").alias("action_day")
            )
            self._table.write(batch_id, counts)

    def read(self) -> DataFrame:
        """Return the counts across all committed batches."""
        return self._table.read()


def split_into_batches(
    actions: DataFrame, load_starts: Sequence[str]
) -> list[DataFrame]:
    """Split actions by ``date`` at each of ``load_starts``. Null dates go in the first batch."""
    log_date = F.col("date")
    batches = []
    for start, end in pairwise([None, *sorted(load_starts), None]):
        batch = actions if start is None else actions.filter(log_date >= start)
        batches.append(
            batch if end is None else batch.filter(log_date.isNull() | (log_date < end))
        )
    return batches


def category_daily_incremental(
    spark: SparkSession,
    source: str,
    *,
    load_starts: Sequence[str] = ("2019-03-01", "2019-04-01"),
    destination: str | None = None,
) -> DataFrame:
    """Merge the log into daily category counts in batches; late data is counted by event date.

    Committed batches are skipped, so an interrupted job can resume and reruns are idempotent.
    """
    counts = DailyCategoryCounts(
        spark, resolve_output_path(spark, destination, "category_daily")
    )
    batches = split_into_batches(read_table(spark, source, ACTIONS), load_starts)
    for batch_id, batch in enumerate(batches):
        counts.apply(batch_id, batch)
    return counts.read()
