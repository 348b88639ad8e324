"""Executor-side steps of near-duplicate detection: shingling, sketching and pair comparison."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

from clickloom.llm.arrays import (
    GOLDEN_RATIO_64,
    BatchIterator,
    group_start_mask,
    chunk_batches,
    hash_spans,
    mix,
    lengths_to_offsets,
    offsets_to_segment_ids,
    pack_binary,
    ranges,
    runs,
    segment_sums,
    unpack_binary,
)
from clickloom.llm.bloom import may_contain
from clickloom.llm.hyperminhash import (
    BUCKETS,
    band_keys,
    estimate_jaccard,
    build_sketches,
)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit hashes of ``width``-word shingles, with offsets.

    Text is ASCII-lowercased and split on ASCII whitespace. A text with at least one word but fewer
    than ``width`` yields a single shingle.
    """
    data, offsets = unpack_binary(pc.ascii_lower(texts))
    starts, ends = runs((data != 0x20) & ((data < 0x09) | (data > 0x0D)), offsets)
    word_offsets = np.searchsorted(starts, offsets)
    # Zero-pad each text so that a short one still fills a shingle.
    word_hashes = np.insert(
        hash_spans(data, starts, ends), np.repeat(word_offsets[1:], width - 1), 0
    )
    counts = np.diff(word_offsets)
    counts = np.maximum(counts - width + 1, counts > 0)
    shingle_starts = ranges(
        word_offsets[:-1] + np.arange(len(texts)) * (width - 1), counts
    )
    hashes = word_hashes[shingle_starts]
    for step in range(1, width):
        hashes = hashes * GOLDEN_RATIO_64 + word_hashes[shingle_starts + step]
    hashes = mix(hashes)
    shingle_offsets = lengths_to_offsets(counts)
    for start, end in zip(shingle_offsets.tolist(), shingle_offsets[1:].tolist()):
        hashes[start:end].sort()
    distinct_indices = np.flatnonzero(
        group_start_mask(offsets_to_segment_ids(shingle_offsets), hashes)
    )
    return hashes[distinct_indices], np.searchsorted(distinct_indices, shingle_offsets)


def _pack_rows(matrix: np.ndarray) -> pa.Array:
    return pack_binary(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _unpack_registers(column: pa.Array) -> np.ndarray:
    return unpack_binary(column, np.uint16)[0].reshape(-1, BUCKETS)


def sketch_texts(width: int, band_width: int, batches: BatchIterator) -> BatchIterator:
    """Yield ``(key, size, digest, buckets)`` for each text.

    ``digest`` is a 128-bit fingerprint of the full shingle set. ``buckets`` holds the LSH band keys
    of the sketch registers, and is empty for an empty set.
    """
    for chunk in chunk_batches(batches, 1 << 20):
        hashes, offsets = shingle_sets(chunk["text"], width)
        digests = np.column_stack(
            [segment_sums(hashes, offsets), segment_sums(mix(hashes), offsets)]
        )
        is_nonempty = np.diff(offsets) > 0
        bucket_keys = band_keys(
            build_sketches(hashes, offsets)[is_nonempty], band_width
        )
        bucket_offsets = lengths_to_offsets(is_nonempty * bucket_keys.shape[1]).astype(
            np.int32
        )
        yield pa.record_batch(
            {
                "key": chunk["key"],
                "size": np.diff(offsets),
                "digest": _pack_rows(digests),
                "buckets": pa.ListArray.from_arrays(
                    bucket_offsets, bucket_keys.ravel()
                ),
            }
        )


def spell_out_sets(
    width: int, wanted: Broadcast, batches: BatchIterator
) -> BatchIterator:
    """Yield ``(node, key, size, registers, shingles)`` for nodes that pass the Bloom filter."""
    filtered_batches = (
        batch.take(may_contain(wanted.value, batch["node"].to_numpy()))
        for batch in batches
    )
    for chunk in chunk_batches(filtered_batches):
        hashes, offsets = shingle_sets(chunk["text"], width)
        yield pa.record_batch(
            {
                "node": chunk["node"],
                "key": chunk["key"],
                "size": np.diff(offsets),
                "registers": _pack_rows(build_sketches(hashes, offsets)),
                "shingles": pack_binary(hashes, offsets),
            }
        )


def list_shingles(batches: BatchIterator) -> BatchIterator:
    """Explode each shingle set into ``(node, shingle)`` rows."""
    for batch in batches:
        hashes, offsets = unpack_binary(batch["shingles"], np.int64)
        nodes = np.repeat(batch["node"].to_numpy(), np.diff(offsets))
        yield from pa.table({"node": nodes, "shingle": hashes}).to_batches(1 << 16)


def keep_promising(least: float, pairs: BatchIterator) -> BatchIterator:
    """Yield ``(node, other_node)`` for pairs with estimated Jaccard similarity >= ``least``."""
    for batch in pairs:
        similarity = estimate_jaccard(
            _unpack_registers(batch["registers"]),
            _unpack_registers(batch["other_registers"]),
            batch["size"].to_numpy(),
            batch["other_size"].to_numpy(),
        )
        yield batch.select(["node", "other_node"]).filter(similarity >= least)


def keep_confirmed(min_percent: int, pairs: BatchIterator) -> BatchIterator:
    """Yield ``(key, other_key)`` for pairs with exact Jaccard similarity >= ``min_percent``%."""
    for batch in pairs:
        left_hashes, left_offsets = unpack_binary(batch["shingles"], np.uint64)
        right_hashes, right_offsets = unpack_binary(batch["other_shingles"], np.uint64)
        set_pairs = zip(
            np.split(left_hashes, left_offsets[1:-1]),
            np.split(right_hashes, right_offsets[1:-1]),
        )
        intersection_sizes = np.array(
            [len(np.intersect1d(*pair, assume_unique=True)) for pair in set_pairs]
        )
        union_sizes = (
            np.diff(left_offsets) + np.diff(right_offsets) - intersection_sizes
        )
        yield batch.select(["key", "other_key"]).filter(
            100 * intersection_sizes >= min_percent * union_sizes
        )
