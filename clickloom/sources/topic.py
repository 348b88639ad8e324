"""Kafka source for the ad-click log. Requires the ``spark-sql-kafka`` package on the cluster."""

from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TOPIC_PREFIX = "kafka://"

_OFFSET_BITS = 48


def parse_topic_options(url: str) -> dict[str, str]:
    """Parse reader options from ``kafka://<broker>[,<broker>...]/<topic>[?<option>=<value>&...]``.

    By default, a new job starts at the latest offsets; a restarted job resumes from its checkpoint.
    No consumer group is set, so concurrent jobs each receive every record.
    """
    parsed_url = urlsplit(url)
    topic = parsed_url.path.removeprefix("/")
    if not parsed_url.netloc or not topic:
        raise ValueError(f"Expected {TOPIC_PREFIX}<brokers>/<topic>.")
    return {
        "kafka.bootstrap.servers": parsed_url.netloc,
        "subscribe": topic,
        "startingOffsets": "latest",
        **dict(parse_qsl(parsed_url.query)),
    }


def as_click_log(messages_df: DataFrame) -> DataFrame:
    """Map Kafka messages to the click log schema, deriving record IDs from partition and offset."""
    record_id = F.shiftleft(F.col("partition").cast("long"), _OFFSET_BITS) + F.col(
        "offset"
    )
    return messages_df.select(
        record_id.alias("record_id"),
        F.col("timestamp").alias("received_at"),
        F.col("value").cast("string").alias("value"),
    )


def read_topic_stream(spark: SparkSession, url: str) -> DataFrame:
    """Read the Kafka topic at ``url`` as a click log stream."""
    return as_click_log(
        spark.readStream.format("kafka").options(**parse_topic_options(url)).load()
    )
