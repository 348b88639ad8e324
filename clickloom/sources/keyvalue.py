"""Read from and write to a Redis-compatible key-value store."""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import batched
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

ConnectionFactory = Callable[[], Any]

_COMMANDS_PER_REQUEST = 1_000


def hash_entries(rows: DataFrame, key: str, field: Column, value: str) -> DataFrame:
    """Convert ``rows`` to ``(key, field, value)`` entries for the Redis hash at ``key``."""
    return rows.select(
        F.lit(key).alias("key"), field.alias("field"), F.col(value).alias("value")
    )


def set_entries(rows: DataFrame, key: str, member: str) -> DataFrame:
    """Convert ``rows`` to entries for the Redis set at ``key``, with a null ``value``."""
    null_value = F.lit(None).cast("long").alias("value")
    return rows.select(
        F.lit(key).alias("key"), F.col(member).alias("field"), null_value
    )


def make_redis_factory(url: str) -> ConnectionFactory:
    """Return a connection factory for ``url``. Executors also need the ``redis`` package."""
    try:
        import redis
    except ImportError as error:
        raise RuntimeError("Publishing to Redis needs the 'redis' package.") from error
    return partial(redis.Redis.from_url, url)


def set_members(
    spark: SparkSession, connect: ConnectionFactory, key: str, name: str
) -> DataFrame:
    """Read the Redis set at ``key`` into the column ``name``, using an SSCAN cursor."""

    def scan_members(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with connect() as client:
            members = client.sscan_iter(key, count=_COMMANDS_PER_REQUEST)
            for batch in batched(members, _COMMANDS_PER_REQUEST):
                yield pa.record_batch({name: pa.array(batch, pa.string())})

    return spark.range(1, numPartitions=1).mapInArrow(scan_members, f"{name} string")


def publish(entries_df: DataFrame, connect: ConnectionFactory) -> None:
    """Write ``entries_df`` from the executors, pipelining commands over one connection per task.

    Totals are set rather than incremented, so task retries and batch replays are idempotent.
    """

    def write_partition(rows: Iterator[Row]) -> None:
        with connect() as client:
            for batch in batched(rows, _COMMANDS_PER_REQUEST):
                pipeline = client.pipeline(transaction=False)
                for key, field, value in batch:
                    if value is None:
                        pipeline.sadd(key, field)
                    else:
                        pipeline.hset(key, field, value)
                pipeline.execute()

    entries_df.select("key", "field", "value").foreachPartition(write_partition)
