"""Benchmark decontamination with spaced seeds.

A mask selects a subset of the tokens in a short span, so its hash is unaffected by substitutions at
the skipped positions. Test and training texts are joined on these hashes, and each hit is verified
by comparing the surrounding tokens. The masks are validated to be lossless (Kucherov et al., 2005):
wherever the allowed substitutions fall in a window, at least one mask placement avoids them all, so
there are no false negatives.
"""

from collections.abc import Sequence
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickloom.llm.arrays import (
    GOLDEN_RATIO_64,
    BatchIterator,
    chunk_batches,
    to_lowercase_code_points,
    hash_spans,
    mix,
    pack_binary,
    runs,
    unpack_binary,
)
from clickloom.llm.bloom import broadcast_bloom_filter, may_contain
from clickloom.llm.corpus import join_by_key, row_key, text_or_empty
from clickloom.operators.joins import salted_join
from clickloom.workspace import materialize, materialize_with_metrics

# "#" includes a token and "-" skips it. Together the masks detect every 13-token match with up to
# two substitutions.
MASKS = ("###-###", "###-#--##")

# Kana and Han are written without spaces, so each character is a separate token.
_CJK_CODE_POINT_RANGE = (0x3040, 0x9FFF)

_KEY_TYPE = "struct<doc_id: long, fingerprint: long>"
_SEED_SCHEMA = "seed long, position int, context binary, n_tokens int"


def max_tolerated_substitutions(masks: Sequence[str], length: int, limit: int) -> int:
    """Return the most substitutions in ``length`` tokens that still guarantee a seed hit.

    The result is capped at ``limit``, and is -1 if no mask fits.
    """
    placements = [
        {shift + step for step, symbol in enumerate(mask) if symbol == "#"}
        for mask in masks
        for shift in range(length - len(mask) + 1)
    ]
    for count in range(limit + 1):
        for substituted in combinations(range(length), count):
            if not any(placement.isdisjoint(substituted) for placement in placements):
                return count - 1
    return limit


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of the lowercased alphanumeric tokens and each text's token offset."""
    code_points, offsets = to_lowercase_code_points(texts, "LMN")
    is_cjk = (code_points >= _CJK_CODE_POINT_RANGE[0]) & (
        code_points <= _CJK_CODE_POINT_RANGE[1]
    )
    starts, ends = runs(code_points != 0, offsets, is_cjk)
    return hash_spans(code_points, starts, ends), np.searchsorted(starts, offsets)


def _generate_seeds(
    masks: Sequence[str], window: int, wanted: Broadcast | None, batches: BatchIterator
) -> BatchIterator:
    """Yield a seed hash per mask and position, with the tokens of all windows containing the seed.

    ``wanted`` is an optional broadcast Bloom filter used to prefilter the seeds.
    """
    context_offsets = np.arange(min(map(len, masks)) - window, window)
    for chunk in chunk_batches(batches):
        tokens, offsets = _hash_tokens(chunk["text"])
        for mask_index, mask in enumerate(masks):
            num_seeds = max(0, len(tokens) - len(mask) + 1)
            seeds = np.full(num_seeds, mask_index, np.uint64)
            for step in (step for step, symbol in enumerate(mask) if symbol == "#"):
                seeds = seeds * GOLDEN_RATIO_64 + tokens[step : step + num_seeds]
            seeds = mix(seeds)
            positions = (
                np.arange(num_seeds)
                if wanted is None
                else may_contain(wanted.value, seeds)
            )
            row_ids = np.searchsorted(offsets, positions, "right") - 1
            fits_in_text = positions + len(mask) <= offsets[row_ids + 1]
            positions = positions[fits_in_text]
            row_ids = row_ids[fits_in_text]
            context_indices = positions[:, None] + context_offsets
            in_bounds = (context_indices >= offsets[row_ids, None]) & (
                context_indices < offsets[row_ids + 1, None]
            )
            context = np.where(
                in_bounds,
                tokens.take(context_indices, mode="clip").astype(np.uint32) | 1,
                0,
            )
            yield pa.record_batch(
                {
                    "key": chunk["key"].take(row_ids),
                    "seed": seeds[positions].view(np.int64),
                    "position": (positions - offsets[row_ids]).astype(np.int32),
                    "context": pack_binary(
                        context.ravel(),
                        np.arange(len(row_ids) + 1) * len(context_offsets),
                    ),
                    "n_tokens": np.diff(offsets)[row_ids].astype(np.int32),
                }
            )


def _verify_hits(allowed: np.ndarray, batches: BatchIterator) -> BatchIterator:
    """Yield the span around each hit that is covered by windows within the substitution limit.

    ``allowed[n]`` is the limit for a window of n tokens, since a short item forms a single window.
    """
    window = len(allowed) - 1
    for batch in filter(len, batches):
        doc_context, item_context = (
            unpack_binary(batch[name], np.uint32)[0].reshape(len(batch), -1)
            for name in ("context", "item_context")
        )
        lookback = doc_context.shape[1] - window
        costs = np.where(
            (doc_context == 0) | (item_context == 0),
            window,
            doc_context != item_context,
        )
        prefix_sums = np.pad(np.cumsum(costs, axis=1), ((0, 0), (1, 0)))
        length = np.minimum(batch["item_tokens"].to_numpy(), window)
        shifts = np.arange(lookback + 1)
        window_costs = (
            np.take_along_axis(prefix_sums, shifts + length[:, None], axis=1)
            - prefix_sums[:, shifts]
        )
        is_match = window_costs <= allowed[length, None]
        position = batch["position"].to_numpy().astype(np.int64)
        spans = {
            "key": batch["key"],
            "item": batch["item"],
            "diagonal": position - batch["item_position"].to_numpy(),
            "start": position - lookback + is_match.argmax(axis=1),
            "end": position - is_match[:, ::-1].argmax(axis=1) + length,
        }
        yield pa.record_batch(spans).filter(is_match.any(axis=1))


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 13,
    max_substitutions: int = 2,
    masks: Sequence[str] = MASKS,
) -> DataFrame:
    """Find all overlaps between ``docs`` (doc_id, text) and ``benchmark`` (item_id, text).

    Texts overlap where ``window`` consecutive tokens match with at most ``max_substitutions``,
    ignoring case and punctuation. Overlapping or adjacent windows are merged. Each output row has
    the document's ``key``, the ``item_id``, the ``start`` and exclusive ``end`` token positions in
    the document, and the ``item_start``.

    * An item shorter than the window must match in full, with as many substitutions as the masks
      tolerate at its length. Items shorter than every mask are too common to indicate leakage.
    * Null and empty texts never match. Long texts are not truncated.
    * Null ids are treated as regular ids, and duplicate rows on either side count once. The result
      is empty if either input is empty.
    """
    allowed = np.array(
        [
            max_tolerated_substitutions(masks, n, max_substitutions)
            for n in range(window + 1)
        ]
    )
    if allowed[window] < max_substitutions or max(map(len, masks)) > window:
        raise ValueError(
            f"The masks would miss {window} tokens with {max_substitutions} changed."
        )

    items_df = benchmark.select(F.col("item_id").alias("doc_id"), "text")
    item_seeds_df, metrics = materialize_with_metrics(
        items_df.select(row_key(), text_or_empty())
        .distinct()
        .mapInArrow(
            partial(_generate_seeds, masks, window, None),
            f"key {_KEY_TYPE}, {_SEED_SCHEMA}",
        )
        .toDF("item", "seed", "item_position", "item_context", "item_tokens"),
        count=F.count("*"),
    )
    bloom_filter = broadcast_bloom_filter(
        item_seeds_df, F.col("seed"), metrics["count"]
    )
    doc_seeds_df = materialize(
        docs.select(row_key(), text_or_empty())
        .mapInArrow(
            partial(_generate_seeds, masks, window, bloom_filter),
            f"key {_KEY_TYPE}, {_SEED_SCHEMA}",
        )
        .drop("n_tokens")
    )
    spans_df = salted_join(doc_seeds_df, item_seeds_df, ["seed"]).mapInArrow(
        partial(_verify_hits, allowed),
        f"key {_KEY_TYPE}, item {_KEY_TYPE}, diagonal long, start long, end long",
    )

    diagonal_cols = ["key", "item", "diagonal"]
    diagonal_window = Window.partitionBy(*diagonal_cols).orderBy("start")
    max_previous_end = F.max("end").over(
        diagonal_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.groupBy(*diagonal_cols, "start")
        .agg(F.max("end").alias("end"))
        .withColumn("apart", F.col("start") > max_previous_end)
        .withColumn("overlap", F.count_if("apart").over(diagonal_window))
        .groupBy(*diagonal_cols, "overlap")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .withColumn("item_start", F.col("start") - F.col("diagonal"))
        .select(
            "key", F.col("item.doc_id").alias("item_id"), "start", "end", "item_start"
        )
    )


def flag_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return a ``contaminated`` flag and the ``find_overlaps`` results for each row of ``docs``."""
    overlap = F.struct("start", "end", "item_id", "item_start")
    overlaps_df = (
        find_overlaps(docs, benchmark, **options)
        .groupBy("key")
        .agg(
            F.max(F.col("end") - F.col("start")).alias("longest"),
            F.sort_array(F.collect_list(overlap)).alias("overlaps"),
        )
    )
    return (
        docs.select(row_key())
        .join(overlaps_df, "key", "left")
        .select(
            "key.doc_id",
            F.col("longest").isNotNull().alias("contaminated"),
            F.coalesce("longest", F.lit(0)).alias("longest_overlap"),
            F.coalesce("overlaps", F.array()).alias("overlaps"),
        )
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows of ``docs`` matched by ``find_overlaps``, preserving all columns."""
    contaminated_keys_df = materialize(
        find_overlaps(docs, benchmark, **options).select("key").distinct()
    )
    return join_by_key(docs, contaminated_keys_df, row_key(), "left_anti")
