"""Integer id sets stored as one bitmap per block, which is very compact for consecutive ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ID_SET_SCHEMA = "block long, members binary"

# Spark's bitmaps have 2**15 bits.
_BLOCK_BITS = 15


def with_id_block(df: DataFrame, id_col: str) -> DataFrame:
    """Add each id's ``block`` and ``bit`` position, which the other functions here require."""
    bit_position = F.col(id_col).bitwiseAND(2**_BLOCK_BITS - 1).cast("int")
    return df.withColumns(
        {"block": F.shiftright(id_col, _BLOCK_BITS), "bit": bit_position}
    )


def build_id_set(df: DataFrame, existing_set: DataFrame) -> DataFrame:
    """Build a set from the ids in ``df`` and merge it with ``existing_set``."""
    new_set = df.groupBy("block").agg(F.bitmap_construct_agg("bit").alias("members"))
    combined = new_set.union(existing_set.select(*new_set.columns))
    return combined.groupBy("block").agg(F.bitmap_or_agg("members").alias("members"))


def exclude_ids(df: DataFrame, id_set: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose id is not in ``id_set``."""
    is_member = F.expr(
        "getbit(int(conv(hex(substr(members, bit div 8 + 1, 1)), 16, 10)), bit % 8)"
    )
    bitmaps = id_set.select(F.col("block").alias("_block"), "members")
    return df.join(
        bitmaps, (F.col("block") == F.col("_block")) & (is_member == 1), "left_anti"
    )
