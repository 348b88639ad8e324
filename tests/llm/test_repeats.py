import hashlib
import os
import random
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm.bwt import bounded_lcp, build_suffix_array
from clickloom.llm.queries import repeat_removal
from clickloom.llm.repeats import remove_repeats
from tests.llm.support import corpus, replace_words, generate_text, table
from tests.support import assert_rows


def brute_force_repeats(rows, min_length):
    """Yield the expected ``(doc_id, n_bytes, spans, kept)`` using a dictionary of all byte windows."""
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_by_window = {}
    for doc_id, text in sorted(row for row in encoded_docs if row[0] is not None):
        for start in range(len(text) - min_length + 1):
            first_doc_by_window.setdefault(text[start : start + min_length], doc_id)
    for doc_id, text in encoded_docs:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - min_length + 1):
            if (
                doc_id is not None
                and first_doc_by_window[text[start : start + min_length]] < doc_id
            ):
                removal_mask[start : start + min_length] = b"\1" * min_length
        spans = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        ]
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield doc_id, len(text), [(run[0], run[-1] + 1) for run in spans], kept_bytes


def assert_matches_brute_force(spark, rows, min_length=50, **options):
    result = remove_repeats(
        corpus(spark, rows), min_length=min_length, **options
    ).collect()
    actual = [
        (doc_id, n_bytes, list(map(tuple, spans)), kept_bytes)
        for doc_id, n_bytes, spans, kept_bytes in result
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force_repeats(rows, min_length), key=repr
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([1, 2, 257]), max_size=40),
    st.integers(1, 4),
    st.integers(1, 30),
)
def test_bounded_lcp_returns_prefix_lengths_capped_at_threshold(
    pattern, repetitions, threshold
):
    text = [*pattern * repetitions, 0]
    symbols = np.array(text, np.uint16)
    suffixes = sorted(text[start:] for start in range(len(text)))
    prefix_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip(suffixes, suffixes[1:])
    ]
    actual = bounded_lcp(symbols[build_suffix_array(symbols, threshold) - 1], threshold)
    assert actual.tolist() == [
        0,
        *(min(length, threshold) for length in prefix_lengths),
    ]


def test_sample_matches_brute_force(spark, sample):
    rows = [(row["doc_id"], row["text"]) for row in table(sample, "documents")]
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, kept_bytes in brute_force_repeats(rows, 50)
    ]
    assert_rows(repeat_removal(spark, sample), expected)


def test_edge_case_rows_match_brute_force(spark):
    passage = generate_text("passage", 30)
    long_text = generate_text("long", 40_000)
    rows = [
        (-5, "<" + passage[:49] + ">"),
        (-4, "(" + passage[:50] + ")"),
        (1, None),
        (2, ""),
        (None, passage),
        (3, passage + passage),
        (3, passage + passage),
        (3, "é" + passage),
        (4, passage[:90]),
        (5, passage[90:130]),
        (6, "\0\1" + "ä" * 40),
        (7, "\0\1" + "ä" * 30 + "ö"),
        (2**62, long_text),
        (8, replace_words(long_text, range(0, 40_000, 700))),
        (9, "a" * 30_000),
        (10, "a" * 49),
        (11, "b" + "a" * 9_000),
    ]
    assert_matches_brute_force(spark, rows)


@pytest.mark.parametrize("length", [3, 11])
def test_binary_alphabet_texts_match_brute_force(spark, length):
    rng = random.Random(length)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 40))) for _ in range(80)]
    assert_matches_brute_force(spark, list(enumerate(texts)), length)


def test_partitioned_search_of_frequent_passage_matches_brute_force(spark):
    passage = generate_text("passage", 25)
    rows = [
        (
            doc_id,
            f"{generate_text(doc_id, 2)} {replace_words(passage, [doc_id % 25])} {generate_text(-doc_id, 2)}",
        )
        for doc_id in range(400)
    ]
    assert_matches_brute_force(spark, rows, part_bytes=20_000)


def test_empty_input_and_input_without_repeats(spark):
    assert_matches_brute_force(spark, [])
    assert_matches_brute_force(spark, [(1, None), (2, "short")])
