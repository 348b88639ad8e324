"""Partition a corpus so that identical byte windows are always assigned to the same shard.

A window's anchor is the minimum hash of its fixed-length substrings (a minimizer; Roberts et al.,
2004), so identical windows have the same anchor. A window whose anchor appears in no other document
can't be a duplicate and is dropped. The remaining windows are sharded by the text segment in which
their anchor first occurs. This key also depends only on the window's bytes, but stays constant
across a copied passage. The passage is therefore shuffled in one piece, rather than as overlapping
fragments that add up to several times its size.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.arrays import (
    GOLDEN_RATIO_64,
    BatchIterator,
    group_start_mask,
    chunk_batches,
    mix,
    lengths_to_offsets,
    offsets_to_segment_ids,
    pack_binary,
    ranges,
    unpack_binary,
)
from clickloom.llm.corpus import task_count
from clickloom.llm.storage import StagedRows

# `text` is a slice, from byte offset `start`, of the staged row at (`home_file`, `home_row`).
PASSAGE_SCHEMA = "doc_id long, home_file long, home_row int, start long, text binary"

_SEGMENT_WINDOWS = 4096
_ANCHORS_PER_BUCKET = 1 << 20
_ANCHORS_PER_SUMMARY = 1 << 20


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows with the same anchor and segment."""

    row: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray


class _AnchorConfig(NamedTuple):
    window: int
    anchor_length: int
    buckets: int


def _doubling_steps(width: int) -> list[int]:
    """Return the shifts that build a rolling aggregate over ``width`` positions by doubling."""
    return [
        min(1 << power, width - (1 << power))
        for power in range((width - 1).bit_length())
    ]


def _find_anchor_runs(scheme: _AnchorConfig, chunk: pa.RecordBatch) -> _AnchorRuns:
    """Find the anchor runs in all rows with a non-null ``doc_id``.

    Each anchor is encoded with its bucket in the high bits and a hash tag in the low 32 bits.
    """
    data, offsets = unpack_binary(chunk["text"])
    hashes = data.astype(np.uint64) * GOLDEN_RATIO_64
    for step in _doubling_steps(scheme.anchor_length):
        hashes = hashes[:-step] * pow(GOLDEN_RATIO_64, step, 2**64) + hashes[step:]
    for step in _doubling_steps(scheme.window - scheme.anchor_length + 1):
        hashes = np.minimum(hashes[:-step], hashes[step:])

    has_id = chunk["doc_id"].is_valid().to_numpy(zero_copy_only=False)
    window_counts = np.maximum(np.diff(offsets) - scheme.window + 1, 0) * has_id
    segment_counts = -(-window_counts // _SEGMENT_WINDOWS)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[: len(hashes)] = group_start_mask(hashes)
    is_boundary[offsets[:-1] + window_counts] = True
    segment_idx = ranges(np.zeros_like(segment_counts), segment_counts)
    is_boundary[
        np.repeat(offsets[:-1], segment_counts) + segment_idx * _SEGMENT_WINDOWS
    ] = True
    is_boundary[-1] = True

    bounds = np.flatnonzero(is_boundary)
    row = offsets_to_segment_ids(np.searchsorted(bounds, offsets))
    start = bounds[:-1] - offsets[row]
    valid_idx = np.flatnonzero(start < window_counts[row])
    anchor = mix(hashes[bounds[valid_idx]])
    anchor = ((anchor >> 32) % scheme.buckets) << 32 | anchor & 0xFFFFFFFF
    return _AnchorRuns(
        row[valid_idx], start[valid_idx], np.diff(bounds)[valid_idx], anchor
    )


def _summarize_anchors(scheme: _AnchorConfig, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Collect the distinct anchors of a single-file batch into one row per bucket.

    Each anchor's ``marks`` entry is twice the index of its first segment, plus 1 if the anchor
    occurs in multiple rows.
    """
    anchors, locations = [], []
    for chunk in chunk_batches([batch], 1 << 17):
        runs = _find_anchor_runs(scheme, chunk)
        row = chunk["row"].to_numpy().astype(np.int64)[runs.row]
        anchors.append(runs.anchor)
        locations.append(row << 32 | runs.start // _SEGMENT_WINDOWS)
    anchor = np.concatenate(anchors)
    location = np.concatenate(locations)
    order = np.argsort(anchor)
    group_starts = np.flatnonzero(group_start_mask(anchor[order]))
    row = (location >> 32).astype(np.int32)[order]
    is_shared = np.minimum.reduceat(row, group_starts) < np.maximum.reduceat(
        row, group_starts
    )
    segment = np.minimum.reduceat(
        np.cumsum(group_start_mask(location), dtype=np.int32)[order], group_starts
    )
    anchor = anchor[order[group_starts]]
    bounds = np.append(np.flatnonzero(group_start_mask(anchor >> 32)), len(anchor))
    return pa.record_batch(
        {
            "bucket": (anchor[bounds[:-1]] >> 32).astype(np.int32),
            "file": pa.repeat(batch["file"][0], len(bounds) - 1),
            "row": pa.repeat(batch["row"][0], len(bounds) - 1),
            "tags": pack_binary(anchor.astype(np.uint32), bounds),
            "marks": pack_binary((2 * segment + is_shared).astype(np.uint16), bounds),
        }
    )


def _summarize_batches(
    scheme: _AnchorConfig, max_bytes: int, batches: BatchIterator
) -> BatchIterator:
    for batch in batches:
        bounds = [
            *np.flatnonzero(group_start_mask(batch["file"].to_numpy())),
            len(batch),
        ]
        file_batches = (batch[start:end] for start, end in zip(bounds, bounds[1:]))
        for chunk in chunk_batches(file_batches, max_bytes, len(batch)):
            yield _summarize_anchors(scheme, chunk)


def _find_shared_anchors(summaries: pa.Table) -> pa.Table:
    """Return the shared anchors and their shard assignments for each summary in a bucket."""
    tags, offsets = unpack_binary(summaries["tags"].combine_chunks(), np.uint32)
    marks, _ = unpack_binary(summaries["marks"].combine_chunks(), np.uint16)
    batch_hash = mix(
        (summaries["file"].to_numpy() + summaries["row"].to_numpy()).view(np.uint64)
    )
    segment = np.repeat(batch_hash << 16, np.diff(offsets)) | marks >> 1

    order = np.argsort(tags)
    group_starts = np.flatnonzero(group_start_mask(tags[order]))
    sizes = np.diff(group_starts, append=len(tags))
    is_shared = (marks & 1).astype(bool)
    is_shared[order[np.repeat(sizes > 1, sizes)]] = True
    segment[order] = np.repeat(np.minimum.reduceat(segment[order], group_starts), sizes)

    shared_idx = np.flatnonzero(is_shared)
    bounds = np.searchsorted(shared_idx, offsets)
    return pa.table(
        {
            "file": summaries["file"],
            "bucket": summaries["bucket"],
            "tags": pack_binary(tags[shared_idx], bounds),
            "shards": pack_binary(mix(segment[shared_idx]).astype(np.int32), bounds),
        }
    )


def _extract_passages(
    scheme: _AnchorConfig, batches: BatchIterator, answers: pa.Table
) -> BatchIterator:
    """Extract a passage for each run of windows that ``answers`` assigns to the same shard."""
    if not len(answers):
        return
    tags, offsets = unpack_binary(answers["tags"].combine_chunks(), np.uint32)
    buckets = np.repeat(
        answers["bucket"].to_numpy().astype(np.uint64), np.diff(offsets)
    )
    anchors, first_idx = np.unique(buckets << 32 | tags, return_index=True)
    shards = unpack_binary(answers["shards"].combine_chunks(), np.int32)[0][first_idx]
    anchor_lookup = pd.Index(anchors)
    for chunk in chunk_batches(batches, 1 << 17):
        runs = _find_anchor_runs(scheme, chunk)
        anchor_idx = anchor_lookup.get_indexer(runs.anchor)
        shared_idx = np.flatnonzero(anchor_idx >= 0)
        row = runs.row[shared_idx]
        start = runs.start[shared_idx]
        shard = shards[anchor_idx[shared_idx]]
        skipped = shared_idx - np.arange(len(shared_idx))
        group_starts = np.flatnonzero(
            group_start_mask(row, start // _SEGMENT_WINDOWS, shard, skipped)
        )
        lengths = (
            np.add.reduceat(runs.windows[shared_idx], group_starts) + scheme.window - 1
        )
        row = row[group_starts]
        start = start[group_starts]
        data, offsets = unpack_binary(chunk["text"])
        yield pa.record_batch(
            {
                "shard": shard[group_starts],
                "doc_id": chunk["doc_id"].take(row),
                "home_file": pc.coalesce(chunk["home_file"], chunk["file"]).take(row),
                "home_row": pc.coalesce(chunk["home_row"], chunk["row"]).take(row),
                "start": chunk["start"].to_numpy()[row] + start,
                "text": pack_binary(
                    data[ranges(offsets[row] + start, lengths)],
                    lengths_to_offsets(lengths),
                ),
            }
        )


def find_shared_passages(
    staged: StagedRows, window_size: int, anchor_length: int
) -> DataFrame:
    """Return the parts of staged passages that may share a window with another, with their shard.

    A passage with null ``home_file`` and ``home_row`` is treated as its own source row. Only six
    bytes per distinct anchor per batch are shuffled; the text itself is not.
    """
    spark = staged.rows.sparkSession
    total_bytes = staged.rows.agg(F.sum("n_bytes")).first()[0] or 0
    bytes_per_anchor = (window_size - anchor_length + 2) // 2
    num_buckets = task_count(spark, total_bytes, bytes_per_anchor * _ANCHORS_PER_BUCKET)
    scheme = _AnchorConfig(window_size, anchor_length, num_buckets)
    summaries_df = staged.rows.select("doc_id", "file", "row", "text").mapInArrow(
        partial(_summarize_batches, scheme, bytes_per_anchor * _ANCHORS_PER_SUMMARY),
        "bucket int, file long, row int, tags binary, marks binary",
    )
    shared_anchors_df = (
        summaries_df.repartition(num_buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(
            _find_shared_anchors, "file long, bucket int, tags binary, shards binary"
        )
    )
    return staged.visit(
        shared_anchors_df,
        partial(_extract_passages, scheme),
        f"shard int, {PASSAGE_SCHEMA}",
    )
