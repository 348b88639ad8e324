"""HyperMinHash (Yu and Weber, 2020): MinHash in 16 bits per bucket.

The top bits of a hash select its bucket. Each register encodes the minimum remainder in its bucket
as the leading-zero count plus one, followed by the ten bits after the first 1. Empty buckets are 0.
"""

import numpy as np

from clickloom.llm.arrays import (
    GOLDEN_RATIO_64,
    group_start_mask,
    mix,
    offsets_to_segment_ids,
)

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10

# Number of remainder bits that a float64 can represent exactly.
_PRECISION = 53

_BUCKET_INDICES = np.arange(BUCKETS, dtype=np.uint64)

# Column i is the probe sequence used to fill bucket i when it is empty.
_DENSIFICATION_ORDER = np.argsort(
    mix(_BUCKET_INDICES[:, None] * BUCKETS + _BUCKET_INDICES), axis=0
).astype(np.uint16)


def build_sketches(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one row of registers per set from concatenated hashes, sorted within each set."""
    set_ids = offsets_to_segment_ids(offsets)
    buckets = hashes >> (64 - BUCKET_BITS)
    min_indices = np.flatnonzero(group_start_mask(set_ids, buckets))
    remainder = np.maximum(hashes[min_indices] << BUCKET_BITS >> (64 - _PRECISION), 1)
    fraction, exponent = np.frexp(remainder.astype(np.float64))
    mantissa = np.ldexp(2 * fraction - 1, MANTISSA_BITS).astype(np.int32)
    registers = np.zeros((len(offsets) - 1, BUCKETS), np.uint16)
    leading_zeros = _PRECISION - exponent
    registers[set_ids[min_indices], buckets[min_indices]] = (
        leading_zeros + 1
    ) << MANTISSA_BITS | mantissa
    return registers


def choose_band_width(similarity: float, max_false_negative_rate: float) -> int:
    """Return the most registers per LSH band within the false negative limit at ``similarity``."""
    widths = range(1, BUCKETS + 1)
    valid_widths = (
        n
        for n in widths
        if (1 - similarity**n) ** (BUCKETS // n) <= max_false_negative_rate
    )
    return max(valid_widths, default=1)


def band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Hash each LSH band of ``width`` registers. Expects sketches of non-empty sets.

    Densification (Shrivastava, 2017) fills each empty bucket from the first non-empty bucket in its
    probe sequence. Otherwise all small sets would collide on their empty bands.
    """
    tagged_registers = _BUCKET_INDICES << 16 | registers
    densified = tagged_registers.copy()
    row_ids, buckets = np.nonzero(registers == 0)
    for probe in _DENSIFICATION_ORDER:
        if not len(row_ids):
            break
        found = registers[row_ids, probe[buckets]] != 0
        densified[row_ids[found], buckets[found]] = tagged_registers[
            row_ids[found], probe[buckets[found]]
        ]
        row_ids = row_ids[~found]
        buckets = buckets[~found]
    keys = _BUCKET_INDICES[: BUCKETS // width]
    for step in range(width):
        keys = mix(
            keys * GOLDEN_RATIO_64
            + densified[:, step : BUCKETS // width * width : width]
        )
    return keys.view(np.int64)


def expected_collisions(left_sizes: np.ndarray, right_sizes: np.ndarray) -> np.ndarray:
    """Return the expected number of register collisions between disjoint sets of the given sizes.

    A bucket's minimum remainder is approximately exponentially distributed, with a rate equal to
    the number of elements per bucket. Each additional leading zero halves the range, and the
    mantissa splits that range into equal intervals.
    """
    left_rate = left_sizes[:, None] / BUCKETS
    right_rate = right_sizes[:, None] / BUCKETS
    low = 0.5 ** np.arange(1, _PRECISION + 1)
    range_prob = np.exp(-(left_rate + right_rate) * low) - np.exp(
        -(left_rate + right_rate) * 2 * low
    )
    return BUCKETS * (
        left_rate
        * right_rate
        / (left_rate + right_rate)
        * range_prob
        * low
        / 2**MANTISSA_BITS
    ).sum(axis=1)


def estimate_jaccard(
    left_registers: np.ndarray,
    right_registers: np.ndarray,
    left_sizes: np.ndarray,
    right_sizes: np.ndarray,
) -> np.ndarray:
    """Estimate row-wise Jaccard similarity from matching registers, correcting for collisions."""
    num_matching = np.count_nonzero(
        (left_registers == right_registers) & (left_registers != 0), axis=1
    )
    num_occupied = np.count_nonzero(left_registers | right_registers, axis=1)
    return (
        np.maximum(num_matching - expected_collisions(left_sizes, right_sizes), 0)
        / num_occupied
    )
