"""Scratch space on the shared storage that ``spark.checkpoint.dir`` names.

Intermediate results are written there as Parquet tables. A lost executor then costs no more than
its running tasks, and Spark plans the next step from the table's real size.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from clickloom.sources.files import locate

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="clickloom-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/clickloom/{prefix}-{uuid.uuid4().hex}"


def resolve_output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path for output ``name`` under ``output_dir``, or under a new scratch directory.

    A job only writes under that path, so multiple jobs can share a directory with other content.
    """
    return f"{output_dir or new_scratch_path(spark, 'output')}/{name}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, clean up the files and caches created in scope by ``materialize`` and ``cached``."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


def cached(df: DataFrame) -> DataFrame:
    """Persist ``df`` for reuse. Lineage is preserved, so lost partitions can be recomputed."""
    if cleanup := _cleanup.get():
        cleanup.callback(df.unpersist)
    return df.persist()


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``df`` to a scratch Parquet table and read it back, truncating its lineage."""
    spark = df.sparkSession
    path = new_scratch_path(spark, "scratch/table")
    # The write fails if the path exists, so cleanup only deletes a directory this call created.
    df.write.parquet(path, mode="errorifexists", compression=compression)
    if cleanup := _cleanup.get():
        fs, hadoop_path = locate(spark, path)
        cleanup.callback(fs.delete, hadoop_path, True)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``df`` and compute the aggregate ``metrics`` in the same pass."""
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(df.observe(observation, *metric_columns)), observation.get
