"""Top-k selection within groups."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the top ``limit`` rows per group, with a 1-based row number in ``rank_col`` if given.

    Spark limits each input partition to ``limit`` rows per group before the shuffle, so no single
    task receives all rows of a skewed group.
    """
    row_number_col = rank_col or "_place"
    ranked = df.withColumn(
        row_number_col,
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by)),
    )
    return ranked.filter(F.col(row_number_col) <= limit).drop("_place")
