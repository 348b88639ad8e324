import re
from itertools import combinations

import pytest

from clickloom.llm.decontamination import (
    drop_contaminated,
    find_overlaps,
    flag_contaminated,
)
from clickloom.llm.queries import benchmark_leaks
from tests.llm.support import (
    collect_by_doc_id,
    corpus,
    replace_words,
    generate_text,
    table,
)
from tests.support import assert_rows, make_df


def items(spark, rows):
    return make_df(
        spark, "item_id long, text string, key string", [(*row, "own") for row in rows]
    )


def test_overlap_tolerates_two_substitutions_but_not_three(spark, salting):
    item = generate_text("item", 13)
    cases = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    rows = [
        (
            n,
            f"{generate_text(n, 5)} {replace_words(item, positions)} {generate_text(-n, 5)}",
        )
        for n, positions in enumerate(cases)
    ]
    overlaps_df = find_overlaps(corpus(spark, rows), items(spark, [(7, item)]))
    expected = [
        (n, 7, 5, 18, 0) for n, positions in enumerate(cases) if len(positions) <= 2
    ]
    assert_rows(
        overlaps_df.select("key.doc_id", "item_id", "start", "end", "item_start"),
        expected,
    )


def test_merges_matching_windows_into_overlaps(spark):
    item = generate_text("item", 60)
    words = item.split()
    texts = {
        1: replace_words(item, range(3, 60, 7)).upper().replace(" ", ",\n"),
        2: " ".join(words[20:40]),
        3: " ".join(words[20:32]),
        4: f"{item} {generate_text(4, 40)} {item}",
    }
    overlaps_df = find_overlaps(corpus(spark, texts.items()), items(spark, [(7, item)]))
    assert_rows(
        overlaps_df.select("key.doc_id", "start", "end", "item_start"),
        [(1, 0, 60, 0), (2, 0, 20, 20), (4, 0, 60, 0), (4, 100, 160, 0)],
    )


def test_flags_sample_documents_sharing_an_ngram_with_benchmark(spark, sample):
    def extract_ngrams(text):
        words = re.findall(r"[^\W_]+", text.lower())
        return {tuple(words[start : start + 13]) for start in range(len(words) - 12)}

    benchmark_ngrams = set().union(
        *(extract_ngrams(row["text"]) for row in table(sample, "benchmark"))
    )
    expected_ids = {
        row["doc_id"]
        for row in table(sample, "documents")
        if extract_ngrams(row["text"]) & benchmark_ngrams
    }
    flags = collect_by_doc_id(benchmark_leaks(spark, sample))
    assert (
        expected_ids
        and {doc_id for doc_id, row in flags.items() if row.contaminated}
        == expected_ids
    )


def test_drop_contaminated_handles_edge_cases(spark):
    item = generate_text("item", 20)
    short_item = generate_text("short", 8)
    cjk_item = "天地玄黄宇宙洪荒日月盈昃辰宿列张"
    benchmark = [
        (1, item),
        (1, item),
        (None, short_item),
        (2, None),
        (3, ""),
        (4, "yes"),
        (5, cjk_item),
    ]
    clean = [(1, None), (2, ""), (3, "yes"), (3, "yes"), (None, generate_text(1, 30))]
    clean.append((4, "no", None, None))
    contaminated = [
        (4, item),
        (None, item),
        (5, f"{generate_text(5, 60_000)} {short_item}"),
        (6, f"问{cjk_item}答"),
    ]
    docs_df = corpus(spark, clean + contaminated + contaminated[:1])
    clean_df = drop_contaminated(docs_df, items(spark, benchmark))
    assert clean_df.columns == docs_df.columns
    assert_rows(clean_df["doc_id", "text"], [row[:2] for row in clean])


def test_handles_empty_corpus_or_benchmark(spark):
    text = generate_text("item", 20)
    assert flag_contaminated(corpus(spark, []), items(spark, [(1, text)])).count() == 0
    flags_df = flag_contaminated(corpus(spark, [(1, text)]), items(spark, []))
    assert_rows(flags_df, [(1, False, 0, ())])


def test_rejects_masks_that_could_miss_an_overlap(spark):
    with pytest.raises(ValueError, match="would miss"):
        find_overlaps(corpus(spark, []), items(spark, []), masks=["######"])
