"""Suffix-array deduplication: remove every long substring that also occurs in an earlier document.

Spark partitions candidate passages into shards so that equal substrings are co-located
(``anchors``). Each task builds the Burrows-Wheeler transform of a block of shards and expands
intervals on it up to the minimum length (``bwt``). Suffixes that remain in the same interval share
a prefix of that length.

A skewed shard, e.g. from a line that occurs in a third of the corpus, is salted into parts. The
first occurrence within each part is still unresolved, and is reshuffled by the full substring.
"""

import math
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickloom.llm.anchors import PASSAGE_SCHEMA, find_shared_passages
from clickloom.llm.arrays import (
    BatchIterator,
    chunk_batches,
    lengths_to_offsets,
    offsets_to_segment_ids,
    pack_binary,
    ranges,
    runs,
    unpack_binary,
)
from clickloom.llm.bwt import bounded_lcp, build_suffix_array
from clickloom.llm.corpus import doc_id, task_count, text_or_empty
from clickloom.llm.storage import StagedRows, with_row_annotations
from clickloom.operators.joins import salted_join
from clickloom.workspace import materialize, materialize_with_metrics

_BLOCK_BYTES = 1 << 17
_TASK_BYTES = 8 << 20

# Each split pass leaves one occurrence of a substring per part, reducing its count by a factor of
# hundreds. After this many passes, shards are searched without splitting.
_MAX_SPLIT_SEARCH_PASSES = 4


def _group_into_blocks(batches: BatchIterator) -> BatchIterator:
    """Rebatch passages, sorted by ``part``, into blocks that never split a part."""
    pending = []
    for chunk in chunk_batches(batches, _BLOCK_BYTES):
        part_ids = chunk["part"].to_numpy()
        last_part_start = np.searchsorted(part_ids, part_ids[-1])
        if last_part_start or pending and pending[-1]["part"][0].as_py() != part_ids[0]:
            yield pa.concat_batches([*pending, chunk[:last_part_start]])
            pending = []
        pending.append(chunk[last_part_start:])
    if pending:
        yield pa.concat_batches(pending)


def _mark_repeated_windows(
    texts: pa.Array, doc_ids: np.ndarray, length: int
) -> np.ndarray:
    """Flag each position whose ``length``-byte window also occurs in an earlier document."""
    data, offsets = unpack_binary(texts)
    # Reserve 1 as the separator between texts and 0 as the final sentinel.
    symbols = np.insert(data.astype(np.uint16) + 2, offsets[1:], 1)
    symbols[-1] = 0
    suffix_array = build_suffix_array(symbols, length)
    interval_starts = np.flatnonzero(
        bounded_lcp(symbols[suffix_array - 1], length) < length
    )
    suffix_doc_ids = np.repeat(doc_ids, np.diff(offsets) + 1)[suffix_array]
    min_doc_ids = np.minimum.reduceat(suffix_doc_ids, interval_starts)
    is_repeat = np.empty(len(symbols), bool)
    is_repeat[suffix_array] = suffix_doc_ids > np.repeat(
        min_doc_ids, np.diff(interval_starts, append=len(suffix_array))
    )
    return is_repeat[symbols > 1]


def _build_span_batch(
    passages: pa.RecordBatch,
    starts: np.ndarray,
    lengths: np.ndarray,
    texts: pa.Array | None = None,
) -> pa.RecordBatch:
    """Build one span per passage. ``text`` is null for a confirmed repeat and set if unresolved."""
    doc_starts = passages["start"].to_numpy() + starts
    source_columns = {
        name: passages[name] for name in ("doc_id", "home_file", "home_row")
    }
    text = pa.nulls(len(doc_starts), pa.binary()) if texts is None else texts
    return pa.record_batch(
        source_columns
        | {"start": doc_starts, "text": text, "end": doc_starts + lengths}
    )


def _search_block(block: pa.RecordBatch, length: int) -> BatchIterator:
    # Deduplicate passages before the transform, keeping the smallest document id for each.
    encoded = block["text"].dictionary_encode()
    text_ids = encoded.indices.to_numpy()
    doc_ids = block["doc_id"].to_numpy()
    data, offsets = unpack_binary(encoded.dictionary)
    min_doc_ids = np.full(len(encoded.dictionary), doc_ids.max())
    np.minimum.at(min_doc_ids, text_ids, doc_ids)
    is_duplicate = doc_ids > min_doc_ids[text_ids]
    passages = block.drop_columns("text")
    yield _build_span_batch(
        passages.filter(is_duplicate), 0, np.diff(offsets)[text_ids[is_duplicate]]
    )

    is_repeat = _mark_repeated_windows(encoded.dictionary, min_doc_ids, length)
    is_full_window = np.arange(len(data)) + length <= np.repeat(
        offsets[1:], np.diff(offsets)
    )
    is_split = block["split"].to_numpy(zero_copy_only=False)
    for window_mask, row_mask, is_unresolved in (
        (is_repeat, ~is_duplicate, False),
        (~is_repeat, ~is_duplicate & is_split, True),
    ):
        starts, ends = runs(window_mask & is_full_window, offsets)
        run_offsets = np.searchsorted(starts, offsets)
        run_counts = np.diff(run_offsets)[text_ids] * row_mask
        row_indices = offsets_to_segment_ids(lengths_to_offsets(run_counts))
        run_indices = ranges(run_offsets[text_ids], run_counts)
        starts, lengths = starts[run_indices], (ends - starts)[run_indices] + length - 1
        texts = (
            pack_binary(data[ranges(starts, lengths)], lengths_to_offsets(lengths))
            if is_unresolved
            else None
        )
        yield _build_span_batch(
            passages.take(row_indices),
            starts - offsets[text_ids[row_indices]],
            lengths,
            texts,
        )


def _search_blocks(length: int, batches: BatchIterator) -> BatchIterator:
    for block in _group_into_blocks(batches):
        yield from _search_block(block, length)


def _search_shards(passages: DataFrame, length: int, part_bytes: float) -> DataFrame:
    """Search each shard of ``passages`` for repeats, salting shards larger than ``part_bytes``."""
    passages, metrics = materialize_with_metrics(
        passages.withColumn("n_bytes", F.length("text")), size=F.sum("n_bytes")
    )
    n_parts = F.ceil(F.sum("n_bytes") / part_bytes).alias("parts")
    skewed_shards = materialize(
        passages.groupBy("shard").agg(n_parts).filter(F.col("parts") > 1)
    )
    salt = F.pmod(F.xxhash64("home_file", "home_row", "start"), "parts")
    return (
        salted_join(passages, skewed_shards, ["shard"], "left")
        .withColumns(
            {"part": F.xxhash64("shard", salt), "split": F.col("parts").isNotNull()}
        )
        .drop("shard", "parts", "n_bytes")
        .repartition(
            task_count(passages.sparkSession, metrics["size"] or 0, _TASK_BYTES), "part"
        )
        .sortWithinPartitions("part")
        .mapInArrow(partial(_search_blocks, length), f"{PASSAGE_SCHEMA}, end long")
    )


def _remove_spans(batches: BatchIterator, repeats: pa.Table) -> BatchIterator:
    for chunk, spans in with_row_annotations(chunk_batches(batches), repeats):
        data, offsets = unpack_binary(chunk["text"])
        coverage_deltas = np.zeros(len(data) + 1, np.int32)
        np.add.at(coverage_deltas, offsets[spans["row"]] + spans["start"], np.int32(1))
        np.add.at(coverage_deltas, offsets[spans["row"]] + spans["end"], np.int32(-1))
        is_removed = np.cumsum(coverage_deltas[:-1], dtype=np.int32) > 0
        starts, ends = runs(is_removed, offsets)
        run_offsets = np.searchsorted(starts, offsets)
        base_offsets = offsets[offsets_to_segment_ids(run_offsets)]
        merged_spans = pa.StructArray.from_arrays(
            [starts - base_offsets, ends - base_offsets], ["start", "end"]
        )
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": pa.ListArray.from_arrays(
                    run_offsets.astype(np.int32), merged_spans
                ),
                "kept": pack_binary(
                    data[~is_removed],
                    offsets - lengths_to_offsets(ends - starts)[run_offsets],
                ),
            }
        )


def remove_repeats(
    docs: DataFrame, *, min_length: int = 50, part_bytes: int = 1 << 20
) -> DataFrame:
    """Return ``(doc_id, n_bytes, spans, kept)`` for each ``(doc_id, text)`` row.

    A byte of the UTF-8 text is removed if it lies in a substring of ``min_length`` bytes that also
    occurs in a document with a smaller id. The result is exact. ``spans`` are the maximal removed
    ranges, from ``start`` to the exclusive ``end``. ``kept`` is binary because a span may end
    mid-character. ``part_bytes`` only bounds memory: a task needs about 100 times that amount.

    * Null and empty texts have zero bytes. Long texts are searched in full, across many tasks.
    * Repeats within a document are kept. Rows with the same id, identical or not, each get a result
      and are not deduplicated against each other. Rows with a null id are excluded from matching.
    * Empty input returns an empty DataFrame.
    """
    if min(min_length, part_bytes) < 1:
        raise ValueError(
            "The minimum length and the size of a part have to be positive."
        )

    def stage_passages(passages: DataFrame) -> StagedRows:
        return StagedRows(passages.withColumn("n_bytes", F.length("text")))

    texts = docs.select(doc_id(), text_or_empty().cast("binary").alias("text"))
    default_source_exprs = [
        "bigint(null) AS home_file",
        "int(null) AS home_row",
        "0L AS start",
    ]
    corpus = unresolved = stage_passages(texts.selectExpr("*", *default_source_exprs))
    # A shorter anchor length yields fewer anchors, but more chance matches.
    anchor_length = math.ceil(0.64 * min_length)
    repeats = []
    for max_part_bytes in (*[part_bytes] * _MAX_SPLIT_SEARCH_PASSES, math.inf):
        passages = find_shared_passages(unresolved, min_length, anchor_length)
        results, metrics = materialize_with_metrics(
            _search_shards(passages, min_length, max_part_bytes),
            in_doubt=F.count("text"),
        )
        repeats.append(results.filter(F.col("text").isNull()))
        if not metrics["in_doubt"]:
            break
        unresolved = stage_passages(results.filter(F.col("text").isNotNull()))
        anchor_length = min_length

    spans = reduce(DataFrame.union, repeats)
    return corpus.visit(
        spans.selectExpr("home_file AS file", "home_row AS row", "start", "end"),
        _remove_spans,
        "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary",
    )
