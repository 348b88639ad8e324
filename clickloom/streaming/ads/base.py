"""Shared parsing and rejected-record handling for the ad-click jobs."""

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from clickloom.operators.ad_clicks import parse_clicks, get_rejected_records
from clickloom.sources.schemas import CLICK_LOG, SCHEMAS
from clickloom.sources.tables import create_empty_df, read_table, stream_table
from clickloom.sources.topic import TOPIC_PREFIX
from clickloom.streaming.job import CATCH_UP, Pace, StreamJob

CLICK_SCHEMA = (
    "record_id long, received_at timestamp, click_time timestamp, day date, "
    "area string, city string, user_id string, ad_id string"
)


class ClickJob(StreamJob):
    """Base class for jobs that process the parsed click log.

    Dates use the time zone ``zone``. Invalid records are written to ``rejects``.
    """

    def __init__(
        self, spark: SparkSession, store: str | None = None, zone: str = "UTC"
    ):
        super().__init__(spark, store)
        self.zone = zone
        self.keeps_rejects = True
        self.rejects = self.append_table(
            "rejects",
            "record_id long, received_at timestamp, value string, reason string",
        )

    @abstractmethod
    def click_writers(self, clicks_df: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers for the parsed clicks, keyed by checkpoint name."""

    def writers(self, stream_df: DataFrame) -> dict[str, DataStreamWriter]:
        writers = self.click_writers(parse_clicks(stream_df, self.zone))
        if self.keeps_rejects:
            writers["rejects"] = self.rejects.writer(get_rejected_records(stream_df))
        return writers

    def run_on(self, source: str, trigger: Pace = CATCH_UP) -> DataFrame:
        """Process the click log from ``source`` and return the result."""
        return self.run(
            stream_table(self.spark, source, CLICK_LOG, trigger.max_files), trigger
        )


def opening_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read a store's seed data. The result is empty for Kafka sources, which have no tables."""
    if source.startswith(TOPIC_PREFIX):
        return create_empty_df(spark, SCHEMAS[table])
    return read_table(spark, source, table)
