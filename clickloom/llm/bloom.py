"""A size-bounded Bloom filter for dropping non-matching rows before a shuffle."""

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# One 64-bit word per key, capped at 32 MiB. Additional keys only raise the false positive rate.
_MIN_WORD_BITS, _MAX_WORD_BITS = 15, 22

# A hash's low bits select the word. The six bits at each of these shifts select a bit within it.
_SHIFTS = (46, 52, 58)


def broadcast_bloom_filter(
    df: DataFrame, key: Column, expected_count: int
) -> Broadcast:
    """Build and broadcast a filter for ``expected_count`` keys. ``key`` must be a 64-bit hash."""
    num_words = 1 << min(
        max(expected_count.bit_length(), _MIN_WORD_BITS), _MAX_WORD_BITS
    )
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in _SHIFTS
    )
    nonzero_words = (
        df.select(key.alias("key"))
        .groupBy(F.col("key").bitwiseAND(num_words - 1).alias("word"))
        .agg(F.bit_or(F.expr(mask)).alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(num_words, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return df.sparkSession.sparkContext.broadcast(bitset)


def may_contain(bitset: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the indices of all ``keys`` in the filter, possibly with false positives."""
    keys = keys.view(np.int64)
    words = bitset[keys & (len(bitset) - 1)]
    indices = np.arange(len(keys))
    for shift in _SHIFTS:
        match_idx = np.flatnonzero(((words >> ((keys >> shift) & 63)) & 1).astype(bool))
        keys = keys[match_idx]
        words = words[match_idx]
        indices = indices[match_idx]
    return indices
