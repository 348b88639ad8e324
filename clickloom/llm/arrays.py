"""NumPy helpers for vectorized processing of text batches as flat arrays."""

import unicodedata
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BatchIterator = Iterator[pa.RecordBatch]

# Odd hash multiplier with well-distributed bits: 2**64 divided by the golden ratio.
GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15


def chunk_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = 1 << 18, max_rows: int = 2048
) -> BatchIterator:
    """Split batches into chunks of about ``max_bytes`` of ``text``. Oversized rows aren't split."""
    for batch in batches:
        offsets = lengths_to_offsets(pc.binary_length(batch["text"]).to_numpy())
        start = 0
        while start < len(batch):
            row_limit = (
                np.searchsorted(offsets, offsets[start] + max_bytes, "right")
                - 1
                - start
            )
            num_rows = min(max(row_limit, 1), max_rows)
            yield batch.slice(start, num_rows)
            start += num_rows


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def group_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any of ``columns``."""
    is_start = np.zeros(len(columns[0]), bool)
    is_start[:1] = True
    for column in columns:
        is_start[1:] |= column[1:] != column[:-1]
    return is_start


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def unpack_binary(
    blobs: pa.Array, dtype: type | str = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack non-null string or binary values into a flat ``dtype`` array and their offsets."""
    blobs = blobs.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = blobs.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(blobs) + 1, 8 * blobs.offset)
    values = np.frombuffer(data_buffer[offsets[0] : offsets[-1]], dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack array segments into an Arrow binary array. Inverse of ``unpack_binary``."""
    byte_offsets = (offsets * values.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    ).cast(pa.binary())


def to_lowercase_code_points(
    texts: pa.Array, categories: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of lowercase code points and the offset of each text.

    Characters outside the major Unicode ``categories`` (e.g. "LN") are mapped to 0.
    """
    decoded = [
        unicodedata.normalize("NFC", text.decode(errors="replace"))
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    codes = np.frombuffer("".join(decoded).encode("utf-32-le"), "<u4").astype(np.intp)
    lookup = np.bincount(codes)
    for code in np.flatnonzero(lookup).tolist():
        is_allowed = unicodedata.category(chr(code))[0] in categories
        lookup[code] = ord(chr(code).lower()[0]) if is_allowed else 0
    return lookup.astype(np.uint32)[codes], lengths_to_offsets(
        [len(text) for text in decoded]
    )


def runs(
    mask: np.ndarray, offsets: np.ndarray, singleton_mask: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of maximal runs of true values in ``mask``, split at ``offsets``.

    Elements also flagged in ``singleton_mask`` each form a run of length one.
    """
    can_merge = mask if singleton_mask is None else mask & ~singleton_mask
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = can_merge[1:] & can_merge[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def hash_spans(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit polynomial hash of each span from a single prefix sum."""
    size = len(symbols)
    powers = np.cumprod(np.full(size + 1, GOLDEN_RATIO_64, np.uint64))
    sums = np.zeros(size + 1, np.uint64)
    np.cumsum(symbols * powers[:-1], out=sums[1:])
    hashes = (
        (sums[ends] - sums[starts])
        * powers[size - starts]
        * pow(GOLDEN_RATIO_64, -size, 2**64)
    )
    return mix(hashes + (ends - starts).astype(np.uint64))


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each segment along the first axis. Empty segments sum to 0."""
    is_nonempty = np.diff(offsets) > 0
    sums = np.zeros((len(is_nonempty), *values.shape[1:]), values.dtype)
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return sums


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
