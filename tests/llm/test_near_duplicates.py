import random
from itertools import combinations

import numpy as np
import pytest

from clickloom.llm import hyperminhash, near_duplicates
from clickloom.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from clickloom.llm.queries import near_duplicate_groups
from tests.llm.support import (
    assert_matches_sql,
    corpus,
    replace_words,
    generate_text,
    count_shuffles,
)
from tests.support import assert_rows


def brute_force_clusters(texts, min_percent):
    def extract_shingles(text):
        words = (text or "").encode().lower().split()
        return {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }

    shingles, labels = list(map(extract_shingles, texts)), list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= min_percent * len(
            shingles[a] | shingles[b]
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return [(n, len(shingles[n]), labels[n], labels[n] == n) for n in range(len(texts))]


def sketches(*hash_sets):
    offsets = np.cumsum([0, *map(len, hash_sets)])
    return hyperminhash.build_sketches(
        np.concatenate([np.sort(hashes) for hashes in hash_sets]), offsets
    )


def test_register_encodes_leading_zeros_and_mantissa_of_min_hash():
    min_hash = 7 << 56 | 0b0001_1010101010_11 << 40
    [registers] = sketches(np.array([min_hash, min_hash + (1 << 55)], np.uint64))
    assert registers[7] == (3 + 1) << 10 | 0b1010101010
    assert np.count_nonzero(registers) == 1


def test_expected_collisions_match_observed_for_disjoint_sets():
    hashes = np.random.default_rng(0).integers(0, 2**64, (200, 3000), np.uint64)
    registers = sketches(*hashes)
    size = np.array([3000])
    collisions = (registers[:100, None] == registers[None, 100:]).sum(axis=2).mean()
    assert collisions == pytest.approx(
        hyperminhash.expected_collisions(size, size)[0], rel=0.15
    )


@pytest.mark.parametrize("size", [45, 900, 18_000])
def test_jaccard_estimate_is_unbiased(size):
    hashes = np.random.default_rng(size).integers(
        0, 2**64, (100, size * 10 // 9), np.uint64
    )
    sketch_pair = (sketches(*hashes[:, :size]), sketches(*hashes[:, -size:]))
    sizes = np.full(100, size)
    assert hyperminhash.estimate_jaccard(
        *sketch_pair, sizes, sizes
    ).mean() == pytest.approx(0.8, abs=0.01)


def test_clusters_match_sql_spec_on_sample(spark, sample):
    assert_matches_sql(
        near_duplicate_groups(spark, sample), sample, "near_duplicate_groups"
    )


def test_large_clusters_and_chains_near_threshold_match_brute_force(
    spark, salting, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "_TILE", 7)
    rng = random.Random(1)
    base_text = generate_text("base", 150)
    chain_words = generate_text("drift", 300).split()
    variants = [
        replace_words(base_text, rng.sample(range(150), rng.randint(1, 6)), n)
        for n in range(120)
    ]
    derived_variants = [
        replace_words(text, [rng.randrange(150)], "again") for text in variants[:30]
    ]
    chain = [" ".join(chain_words[start : start + 100]) for start in range(0, 200, 10)]
    texts = rng.sample(variants + derived_variants + chain + variants[:3] * 20, 230)
    clusters_df = find_near_duplicates(corpus(spark, enumerate(texts)))
    assert_rows(clusters_df.drop("key"), brute_force_clusters(texts, 80))


def test_duplicates_with_shared_edits_avoid_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_links = near_duplicates._links

    def links_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_links(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_links", links_spy)
    base_text = generate_text("base", 150)
    variants = [
        replace_words(base_text, [10 + n % 30, 50 + n % 29, 90 + n % 31], n)
        for n in range(60)
    ]
    texts = [
        *variants,
        *(f"{text} more{n}" for n, text in enumerate(variants)),
        base_text,
    ]
    clusters_df = find_near_duplicates(corpus(spark, enumerate(texts)), min_percent=85)
    assert_rows(clusters_df.drop("key"), brute_force_clusters(texts, 85))
    assert pair_counts[-1] <= len(variants)


def test_find_near_duplicates_handles_edge_cases(spark):
    text = generate_text("text", 24)
    long_text = generate_text("long", 60_000)
    prefixes = [" ".join(text.split()[:count]) for count in (21, 17)]
    texts = [None, "", " \n", "A b", "a\tB", "a b c", "É", "é"]
    texts += [text, *prefixes, long_text, long_text + " more"]
    rows = [*enumerate(texts), (4, texts[4]), (None, text)]
    expected = brute_force_clusters(texts, 85)
    assert [row[2] for row in expected] == [0, 1, 2, 3, 3, 5, 6, 7, 8, 8, 10, 11, 11]
    clusters_df = find_near_duplicates(corpus(spark, rows), min_percent=85)
    assert_rows(
        clusters_df.drop("key"), [*expected, expected[4], (None, 20, None, True)]
    )


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text("text", 80)
    other_text = generate_text("other", 80)
    docs_df = corpus(
        spark, [(1, text), (1, text), (2, text + " end"), (2, other_text), (3, None)]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows(deduped_df["doc_id", "text"], [(1, text), (2, other_text), (3, None)])


def test_dropping_few_duplicates_does_not_shuffle_text(spark):
    text = generate_text("text", 80)
    other_text = generate_text("other", 80)
    deduped_df = drop_near_duplicates(
        corpus(spark, enumerate([text, text, text + " end", other_text]))
    )
    assert count_shuffles(deduped_df) == 0
    assert_rows(deduped_df["doc_id", "text"], [(0, text), (3, other_text)])


def test_handles_empty_input(spark):
    assert find_near_duplicates(corpus(spark, [])).count() == 0
