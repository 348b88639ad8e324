"""Keyed permutation of an arbitrary integer range, without a lookup table or a sort."""

import numpy as np

from clickloom.llm.arrays import GOLDEN_RATIO_64, mix

_ROUNDS = 8


def permute(
    indices: np.ndarray, size: int, key: int, *, inverse: bool = False
) -> np.ndarray:
    """Map ``indices`` through the permutation of ``range(size)`` determined by ``key``.

    A balanced Feistel network permutes the range rounded up to a power of four. Cycle walking
    (Black and Rogaway, 2002) reapplies it to out-of-range values until they are back in range,
    which takes fewer than four passes on average.
    """
    values = np.asarray(indices).astype(np.uint64)
    if np.any(values >= size):
        raise ValueError(f"Only the numbers from 0 up to {size} are permuted.")
    half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
    mask = (1 << half_bits) - 1
    seed = mix(np.array([key % 2**64], np.uint64))
    subkeys = mix(seed + np.arange(1, _ROUNDS + 1, dtype=np.uint64) * GOLDEN_RATIO_64)
    pending = np.arange(len(values))
    while len(pending):
        left = values[pending] >> half_bits
        right = values[pending] & mask
        for subkey in subkeys[::-1] if inverse else subkeys:
            left, right = right, left ^ (mix(right + subkey) & mask)
        values[pending] = (right << half_bits) | left
        pending = pending[values[pending] >= size]
    return values.astype(np.int64)
