"""Read input tables and overwrite output tables.

A ``source`` specifies the location of the input tables:

* a directory containing ``<table>.parquet`` for each table, as a file or a directory of files;
* ``catalog:<database>``, for tables in a catalog database;
* ``kafka://<brokers>/<topic>``, for the ad-click log as a live stream.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.readwriter import DataFrameWriter
from pyspark.sql.types import StructType

from clickloom.sources.files import is_file, is_partitioned_by
from clickloom.sources.schemas import CLICK_LOG, SCHEMAS, conform_to_schema
from clickloom.sources.topic import TOPIC_PREFIX, read_topic_stream

CATALOG_PREFIX = "catalog:"


def qualified_name(*parts: str) -> str:
    """Build a quoted catalog identifier. Dots within a part separate namespaces."""
    names = (name for part in parts for name in part.split("."))
    return ".".join("`" + name.replace("`", "``") + "`" for name in names)


def read_table(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Read an input table and validate it against its declared schema."""
    if source.startswith(TOPIC_PREFIX):
        raise ValueError(
            f"{table} has to come from a folder or a database, not from a topic."
        )
    if source.startswith(CATALOG_PREFIX):
        df = spark.table(qualified_name(source.removeprefix(CATALOG_PREFIX), table))
    else:
        path = f"{source}/{table}.parquet"
        df = spark.read.parquet(path)
        # Spark infers this partition column as a date, but the schema declares it as a string.
        if ("date", "date") in df.dtypes and is_partitioned_by(spark, path, "date"):
            df = df.withColumn("date", F.col("date").cast("string"))
    return conform_to_schema(df, table)


def stream_table(
    spark: SparkSession, source: str, table: str, max_files: int | None = None
) -> DataFrame:
    """Stream an input table, reading at most ``max_files`` files per micro-batch, oldest first."""
    if source.startswith(TOPIC_PREFIX):
        if table != CLICK_LOG:
            raise ValueError(f"A topic carries {CLICK_LOG} only, not {table}.")
        return read_topic_stream(spark, source)
    reader = spark.readStream
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if source.startswith(CATALOG_PREFIX):
        table_name = qualified_name(source.removeprefix(CATALOG_PREFIX), table)
        return conform_to_schema(reader.table(table_name), table)
    try:
        read_table(spark, source, table)
    except AnalysisException as error:
        # The directory may not contain any files yet.
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
    path = f"{source}/{table}.parquet"
    if is_file(spark, path):
        # The streaming file source only accepts a single file as a glob pattern.
        path = f"{source}/{{{table}.parquet}}"
    return reader.schema(SCHEMAS[table]).parquet(path)


def read_stream_snapshot(spark: SparkSession, source: str, table: str) -> DataFrame:
    """Batch-read a streaming source's current files, adding ``file`` and ``modified_at``."""
    if source.startswith(TOPIC_PREFIX):
        empty_df = create_empty_df(spark, SCHEMAS[table])
        return empty_df.selectExpr(
            "*", "string(null) AS file", "timestamp(null) AS modified_at"
        )
    if source.startswith(CATALOG_PREFIX):
        df = spark.table(qualified_name(source.removeprefix(CATALOG_PREFIX), table))
    else:
        df = spark.read.schema(SCHEMAS[table]).parquet(f"{source}/{table}.parquet")
    metadata_exprs = [
        "_metadata.file_path AS file",
        "_metadata.file_modification_time AS modified_at",
    ]
    return df.selectExpr("*", *metadata_exprs)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with ``schema`` that the optimizer recognizes as empty."""
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*null_cols).limit(0)


def writer(df: DataFrame, *partition_by: str) -> DataFrameWriter:
    """Return a writer that rebalances partitioned output to avoid small files and task skew."""
    if not partition_by:
        return df.write
    return df.hint("rebalance", *partition_by).write.partitionBy(*partition_by)


def _read_back(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def overwrite_table(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and return the stored table."""
    df_writer = writer(df, *partition_by).option("partitionOverwriteMode", "static")
    df_writer.parquet(path, mode="overwrite")
    return _read_back(df, path)


def overwrite_partitions(df: DataFrame, path: str, partition_by: str) -> DataFrame:
    """Overwrite only the partitions present in ``df`` and return the full table."""
    df_writer = writer(df, partition_by).option("partitionOverwriteMode", "dynamic")
    df_writer.parquet(path, mode="overwrite")
    return _read_back(df, path)
