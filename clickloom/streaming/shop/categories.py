"""A live leaderboard of the top categories per day."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from clickloom.operators.actions import with_event_time
from clickloom.operators.categories import count_category_actions, hottest_per_group
from clickloom.sources.schemas import ACTIONS
from clickloom.sources.stores import replace_groups
from clickloom.sources.tables import stream_table
from clickloom.streaming.job import CATCH_UP, Pace, StreamJob, foreach_batch
from clickloom.streaming.leaderboard import refresh_leaderboard


class CategoryLeaderboard(StreamJob):
    """The top ``limit`` categories per event date. All counts are kept in Spark state."""

    def __init__(self, spark: SparkSession, store: str | None = None, limit: int = 10):
        super().__init__(spark, store)
        self.limit = limit
        self.board = self.table(
            "leaderboard",
            "day date, category_id string, category_rank int, click_count long, "
            "order_count long, pay_count long",
            replace_groups("day"),
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "leaderboard": foreach_batch(
                count_category_actions(with_event_time(stream), "day"), self._refresh
            )
        }

    def result(self) -> DataFrame:
        return self.board.read()

    def _refresh(self, version: int, updated_counts: DataFrame) -> None:
        select_top_k = partial(hottest_per_group, keys=["day"], limit=self.limit)
        refresh_leaderboard(
            self.board, version, updated_counts, ["day"], "category_id", select_top_k
        )


def top_categories_daily_stream(
    spark: SparkSession,
    source: str,
    *,
    store: str | None = None,
    limit: int = 10,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Maintain the top categories per day from the action stream."""
    actions = stream_table(spark, source, ACTIONS, pace.max_files)
    return CategoryLeaderboard(spark, store, limit).run(actions, pace)
