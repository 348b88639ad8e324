"""Compute a bounded longest common prefix (LCP) array from a Burrows-Wheeler transform (BWT).

Implements the breadth-first algorithm of Beller, Gog, Ohlebusch and Schnattinger (2013), vectorized
to extend all intervals for a given prefix length at once.
"""

import numpy as np

from clickloom.llm.arrays import group_start_mask, ranges


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array sorted by at least the first ``depth`` symbols of each suffix.

    The order of ties doesn't affect backward search for patterns of up to ``depth`` symbols. Each
    pass packs as many ranks from the previous pass as will fit into one sort key.
    """
    ranks, sorted_depth = symbols.astype(np.int64), 1
    while True:
        bits_per_rank = max(1, int(ranks.max()).bit_length())
        ranks_per_key = min(63 // bits_per_rank, -(-depth // sorted_depth))
        keys = ranks.copy()
        for i in range(1, ranks_per_key):
            next_ranks = ranks[i * sorted_depth :]
            keys <<= bits_per_rank
            keys[: len(next_ranks)] |= next_ranks
        order = np.argsort(keys)
        sorted_depth *= ranks_per_key
        if sorted_depth >= depth:
            return order
        ranks[order] = np.cumsum(group_start_mask(keys[order]))


def bounded_lcp(bwt: np.ndarray, threshold: int) -> np.ndarray:
    """Return the LCP length of each sorted suffix with its predecessor, capped at ``threshold``.

    The text must end with a sentinel smaller than all other symbols. Suffixes that share a prefix
    form an interval, and prepending a symbol to that prefix gives the next interval. The first
    prefix whose interval ends at a row is one symbol longer than that row's LCP, so values are
    found in increasing order and the search can stop at the threshold.
    """
    size = len(bwt)
    order = np.argsort(bwt, kind="stable").astype(np.int32)
    is_group_start = group_start_mask(bwt[order])
    # For each row, compute the LF mapping (the row reached by prepending its symbol) and the
    # previous and next rows with the same symbol.
    lf_mapping, prev_occurrence, next_occurrence = np.empty((3, size), np.int32)
    lf_mapping[order] = np.arange(size, dtype=np.int32)
    prev_occurrence[order] = np.where(is_group_start, -1, np.roll(order, 1))
    next_occurrence[order] = np.where(
        np.roll(is_group_start, -1), size, np.roll(order, -1)
    )

    lcp = np.full(size + 1, threshold, np.int32)
    lcp[0] = 0
    starts, ends = np.int32([0]), np.int32([size])
    for length in range(threshold):
        widths = ends - starts
        rows = ranges(starts, widths)
        # A symbol's first and last occurrences in an interval bound its backward extension.
        # Intervals for the same prefix length are disjoint, so sorting pairs up the bounds.
        first_rows = rows[prev_occurrence[rows] < np.repeat(starts, widths)]
        last_rows = rows[next_occurrence[rows] >= np.repeat(ends, widths)]
        starts = np.sort(lf_mapping[first_rows])
        ends = np.sort(lf_mapping[last_rows]) + 1
        unvisited_idx = np.flatnonzero(lcp[ends] == threshold)
        starts = starts[unvisited_idx]
        ends = ends[unvisited_idx]
        lcp[ends] = length
    return lcp[:size]
