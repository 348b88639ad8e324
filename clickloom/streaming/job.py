"""Storage, trigger configuration and lifecycle management shared by all streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from clickloom.defaults import BATCH_SECONDS
from clickloom.sources.files import exists
from clickloom.sources.stores import Transform, VersionedTable
from clickloom.workspace import new_scratch_path, scratch_scope


@dataclass(frozen=True)
class Pace:
    """Trigger and rate-limit settings for a streaming job.

    With ``follow``, the job triggers a micro-batch every ``interval_seconds`` until stopped;
    otherwise it processes the available data and exits. ``max_files`` limits the number of files
    read from a table per micro-batch.
    """

    follow: bool = False
    interval_seconds: int = BATCH_SECONDS
    max_files: int | None = None

    def apply(self, writer: DataStreamWriter) -> DataStreamWriter:
        if self.follow:
            return writer.trigger(processingTime=f"{self.interval_seconds} seconds")
        return writer.trigger(availableNow=True)


CATCH_UP = Pace()

# Spark disables adaptive query execution for stateful streams. The foreachBatch handlers need it,
# or every batch, however small, would run a task and write a file per shuffle partition.
_BATCH_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}


@contextmanager
def _apply_batch_settings(stream_session: SparkSession) -> Iterator[None]:
    """Apply the batch settings to a stream's cloned session for one micro-batch."""
    with ExitStack() as stack:
        for key, value in _BATCH_SETTINGS.items():
            stack.callback(stream_session.conf.set, key, stream_session.conf.get(key))
            stream_session.conf.set(key, value)
        yield


def foreach_batch(
    stream: DataFrame, handler: Callable[[int, DataFrame], object]
) -> DataStreamWriter:
    """Call ``handler(version, batch_df)`` with the new or updated rows of every micro-batch.

    Versions start at 1 because 0 is reserved for a table's seed data. A replayed batch keeps its
    original version.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with _apply_batch_settings(batch_df.sparkSession), scratch_scope():
            handler(batch_id + 1, batch_df)

    return stream.writeStream.outputMode("update").foreachBatch(handle_batch)


def write_changes(stream: DataFrame, table: VersionedTable) -> DataStreamWriter:
    """Write each micro-batch's new or updated rows to ``table``, rebalanced for even file sizes."""
    return foreach_batch(
        stream, lambda version, df: table.write(version, df.hint("rebalance"))
    )


def start_queries(writers: Iterable[DataStreamWriter]) -> list[StreamingQuery]:
    """Start all ``writers``. If one fails to start, stop the queries already started."""
    with ExitStack() as stack:
        queries = []
        for writer in writers:
            queries.append(writer.start())
            stack.callback(queries[-1].stop)
        stack.pop_all()
    return queries


def await_queries(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all ``queries`` to terminate. If one fails, stop the others and raise its error."""
    running = queries
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in running:
            query.stop()


class AppendTable:
    """An append-only Parquet table with exactly-once writes.

    It is written either by a dedicated query using Spark's file sink, or by a query that already
    reads the rows and appends them as versions of ``versioned_table``. A table keeps its original
    write method, because the two queries may have stopped at different offsets.
    """

    def __init__(self, versioned_table: VersionedTable, partition_by: Sequence[str]):
        self.path = versioned_table.path
        self._spark = versioned_table.spark
        self._schema = versioned_table.schema
        self._partition_by = partition_by
        self._batches = versioned_table

    def has_own_query(self) -> bool:
        return exists(self._spark, f"{self.path}/_spark_metadata")

    def writer(
        self, stream: DataFrame, spread: Column | None = None
    ) -> DataStreamWriter:
        """Return a Parquet file sink writer for ``stream``.

        With ``spread``, each batch writes at most one file per partition and value of that column.
        """
        if spread is not None:
            stream = stream.repartition(*self._partition_by, spread)
        writer = stream.select(*self._schema.names).writeStream.format("parquet")
        return writer.partitionBy(*self._partition_by).option("path", self.path)

    def append(self, version: int, df: DataFrame) -> None:
        """Append a micro-batch from another query. Replaying a ``version`` is a no-op."""
        self._batches.write(version, df)

    def read(self) -> DataFrame:
        if not self.has_own_query():
            return self._batches.read()
        return (
            self._spark.read.schema(self._schema)
            .parquet(self.path)
            .select(*self._schema.names)
        )


class StreamJob(ABC):
    """One or more streaming queries and the persistent tables they maintain under ``store``."""

    def __init__(self, spark: SparkSession, store: str | None = None):
        self.spark = spark
        self.store = store or new_scratch_path(spark, type(self).__name__)
        self._tables: dict[str, VersionedTable] = {}

    @abstractmethod
    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's writers for ``stream``, keyed by checkpoint name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the currently stored result. Safe to call while the job is running."""

    def table(
        self,
        name: str,
        schema: str,
        combine: Transform | None = None,
        partition_by: Sequence[str] = (),
        index: Sequence[str] = (),
    ) -> VersionedTable:
        path = f"{self.store}/{name}"
        self._tables[name] = VersionedTable(
            self.spark, path, schema, combine, partition_by, index
        )
        return self._tables[name]

    def append_table(
        self, name: str, schema: str, partition_by: Sequence[str] = ()
    ) -> AppendTable:
        return AppendTable(
            self.table(name, schema, partition_by=partition_by), partition_by
        )

    def ready_writers(self, stream: DataFrame, pace: Pace) -> list[DataStreamWriter]:
        """Return the job's writers with their triggers and checkpoint locations configured."""
        writers = self.writers(stream)
        checkpoints = {name: f"{self.store}/checkpoints/{name}" for name in writers}
        # A new checkpoint restarts batch IDs at 0, so tables would treat new batches as replays.
        can_resume = all(
            exists(self.spark, f"{path}/offsets") for path in checkpoints.values()
        )
        if not can_resume and any(
            table.latest_version() > 0 for table in self._tables.values()
        ):
            raise ValueError(
                f"{self.store} has lost the checkpoint that its tables belong to."
            )
        for table in self._tables.values():
            table.folds_in_background = pace.follow
        return [
            pace.apply(writer).option("checkpointLocation", checkpoints[name])
            for name, writer in writers.items()
        ]

    def start(self, stream: DataFrame, pace: Pace = CATCH_UP) -> list[StreamingQuery]:
        """Start processing ``stream`` in the background."""
        return start_queries(self.ready_writers(stream, pace))

    def run(self, stream: DataFrame, pace: Pace = CATCH_UP) -> DataFrame:
        """Process ``stream`` and return the result."""
        await_queries(self.start(stream, pace))
        return self.result()
