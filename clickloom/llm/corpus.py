"""Shared DataFrame helpers for the corpus operators."""

import math
import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Matches tokens delimited by ASCII whitespace.
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"

MAX_CLASSES = 500

_MIN_RANGES = 256


def doc_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_words(text: Column, pattern: str = NON_WHITESPACE_PATTERN) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a loop."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def row_key(*columns: str) -> Column:
    """Build a composite ``key`` that distinguishes rows with a null or duplicate ``doc_id``.

    The key combines the id with a fingerprint of the text and any additional ``columns``.
    """
    values = [F.col(name).cast("string") for name in ("text", *columns)]
    fingerprint = F.xxhash64(*values, *(value.isNull() for value in values))
    return F.struct(doc_id(), fingerprint.alias("fingerprint")).alias("key")


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it doesn't collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def join_by_key(
    docs: DataFrame, lookup_df: DataFrame, key: Column, how: str
) -> DataFrame:
    """Join ``docs`` on ``key`` to ``lookup_df.key``, returning only the columns of ``docs``."""
    join_col = unique_column_name(docs, "key")
    keys_df = lookup_df.select(F.col("key").alias(join_col))
    return docs.withColumn(join_col, key).join(keys_df, join_col, how).drop(join_col)


def task_count(spark: SparkSession, size: int, size_per_task: int) -> int:
    """Return the task count for about ``size_per_task`` each, at least the default parallelism."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(size / size_per_task))


def with_running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    value: str,
    row_count: int,
) -> DataFrame:
    """Add an ``offset`` column with the sum of ``value`` over the preceding rows in each group.

    The first of ``order_cols`` must be a 64-bit hash. The hash space is split into about
    ``sqrt(row_count)`` ranges that are summed separately, so no task has to sort an entire group.
    ``df`` is scanned twice.
    """
    range_bits = max(_MIN_RANGES, math.isqrt(row_count)).bit_length() - 1
    bucketed_df = df.withColumn("_range", F.shiftright(order_cols[0], 64 - range_bits))
    partition_cols = [*group_cols, "_range"]
    preceding = (Window.unboundedPreceding, -1)
    group_window = (
        Window.partitionBy(*group_cols or [F.lit(0)])
        .orderBy("_range")
        .rowsBetween(*preceding)
    )
    range_window = (
        Window.partitionBy(*partition_cols).orderBy(*order_cols).rowsBetween(*preceding)
    )
    range_offsets_df = (
        bucketed_df.groupBy(*partition_cols)
        .agg(F.sum(value).alias("_total"))
        .select(
            *partition_cols,
            F.coalesce(F.sum("_total").over(group_window), F.lit(0)).alias("_start"),
        )
    )
    offset = F.col("_start") + F.coalesce(F.sum(value).over(range_window), F.lit(0))
    return bucketed_df.join(range_offsets_df, partition_cols).select(
        *df.columns, offset.alias("offset")
    )


def sample_per_class(df: DataFrame, label_col: str, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` distinct rows per non-null label, using a hash of ``doc_id``.

    Large classes are downsampled first, so only about twice the sample size is shuffled.
    """
    labelled_df = df.filter(F.col(label_col).isNotNull())
    class_counts = (
        labelled_df.groupBy(label_col).count().limit(MAX_CLASSES + 1).collect()
    )
    if len(class_counts) > MAX_CLASSES:
        raise ValueError(
            f"{label_col} has more than {MAX_CLASSES} values, too many for a class label."
        )
    if not class_counts:
        return labelled_df
    fractions = F.create_map(
        *(
            F.lit(x)
            for label, count in class_counts
            for x in (label, 2 * sample_size / count)
        )
    )
    uniform_hash = F.shiftrightunsigned(F.xxhash64("doc_id"), 11) / 2**53
    row_number = F.row_number().over(
        Window.partitionBy(label_col).orderBy(uniform_hash, *df.columns)
    )
    sampled_df = labelled_df.filter(
        uniform_hash < fractions[F.col(label_col)]
    ).distinct()
    return (
        sampled_df.withColumn("_place", row_number)
        .filter(F.col("_place") <= sample_size)
        .drop("_place")
    )
