from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from clickloom.llm.mixing import MixConfig, allocate_budgets, mix_documents, plan_mix
from clickloom.llm.queries import TRAINING_MIX, source_mix
from tests.llm.support import corpus, generate_text, count_shuffles, table
from tests.support import assert_rows, make_df, collect_sorted_rows


def brute_force_budgets(supply, config, budget, parent=()):
    """Split the budget recursively by weight, redistributing until no child exceeds capacity."""
    if parent in supply:
        return {parent: budget}
    capacity, allocated = Counter(), {}
    for leaf, tokens in supply.items():
        if leaf[: len(parent)] == parent:
            capacity[leaf[: len(parent) + 1]] += tokens * config.max_epochs
    while pending := [child for child in capacity if child not in allocated]:
        weights = {child: config.weights.get(child, 1) for child in pending}
        rate = (budget - sum(allocated.values())) / sum(weights.values())
        saturated = {
            child: capacity[child]
            for child in pending
            if capacity[child] <= rate * weights[child]
        }
        allocated |= saturated or {child: rate * weights[child] for child in pending}
    subtree_budgets = (
        brute_force_budgets(supply, config, share, child)
        for child, share in allocated.items()
    )
    return {
        leaf: tokens for budgets in subtree_budgets for leaf, tokens in budgets.items()
    }


def test_redistributes_shortfall_to_siblings_before_ancestors(spark):
    supply = {
        ("web", "en", "small"): 10,
        ("web", "en", "large"): 10_000,
        ("web", "de", "only"): 100,
        ("web", "de", "banned"): 10_000,
        ("books", None, None): 10_000,
    }
    leaves_df = make_df(
        spark,
        "leaf struct<domain string, lang string, source string>, supply long",
        supply.items(),
    )
    config = MixConfig(weights={("web",): 3, ("web", "de", "banned"): 0})
    budgets_df = allocate_budgets(leaves_df, config, 1000).select(
        "leaf.source", "budget"
    )
    assert_rows(budgets_df, [("small", 10), ("large", 640), ("only", 100), (None, 250)])


def test_sample_mix_matches_brute_force_budgets_and_selects_prefix_per_leaf(
    spark, sample
):
    doc_sizes = defaultdict(dict)
    for row in table(sample, "documents"):
        leaf = (
            TRAINING_MIX.domains.get(row["source"], "web"),
            row["lang"],
            row["source"],
        )
        doc_sizes[leaf][row["doc_id"]] = len(row["text"].encode().split())
    supply = {leaf: sum(sizes.values()) for leaf, sizes in doc_sizes.items()}
    total_budget = round(TRAINING_MIX.share * sum(supply.values()))

    selected_by_leaf = defaultdict(list)
    for row in source_mix(spark, sample).collect():
        selected_by_leaf[row.domain, row.lang, row.source].append(row)
    budgets = {leaf: rows[0].leaf_budget for leaf, rows in selected_by_leaf.items()}
    assert budgets == pytest.approx(
        brute_force_budgets(supply, TRAINING_MIX, total_budget), abs=3
    )
    assert sum(budgets.values()) == total_budget
    for leaf, rows in selected_by_leaf.items():
        sizes = [doc_sizes[leaf][row.doc_id] for row in rows]
        assert 0 <= sum(sizes) - budgets[leaf] < max(sizes)
        for epoch in range(max(row.epoch for row in rows)):
            assert sorted(row.doc_id for row in rows if row.epoch == epoch) == sorted(
                doc_sizes[leaf]
            )


def test_selection_is_deterministic_per_seed_and_monotonic_in_budget(spark):
    docs_df = corpus(spark, [(doc_id, "text") for doc_id in range(1000)])

    def select_doc_ids(df, **options):
        return set(
            collect_sorted_rows(
                plan_mix(df, MixConfig(**options), tokens=F.lit(10)), "doc_id"
            )
        )

    baseline = select_doc_ids(docs_df, tokens=3000)
    assert len(baseline) == 300
    assert baseline < select_doc_ids(docs_df.repartition(7), tokens=3001)
    assert baseline != select_doc_ids(docs_df, tokens=3000, seed=1)


@pytest.mark.parametrize("share", [0.3, 1.6])
def test_mix_matches_plan_and_avoids_shuffle(spark, share):
    rows = [
        (i if i % 10 else None, generate_text(i, i % 7), lang, source)
        for i, (lang, source) in enumerate([("en", "a"), ("de", "a"), (None, "b")] * 60)
    ]
    docs_df = corpus(spark, rows + rows[:20])
    config = MixConfig(share=share, max_epochs=2)
    plan_rows = plan_mix(docs_df, config).collect()
    mixed_df = mix_documents(docs_df, config)
    assert count_shuffles(mixed_df) == 0
    assert Counter(collect_sorted_rows(mixed_df, "doc_id", "lang")) == Counter(
        (row.doc_id, row.lang) for row in plan_rows for _ in range(row.copies)
    )


def test_mix_handles_edge_cases_and_preserves_columns(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (None, "c"),
        (2, "d", None, None),
        (3, generate_text(3, 60_000)),
    ]
    docs_df = corpus(spark, [*rows, (4, None), (5, " ")])
    mixed_df = mix_documents(docs_df, MixConfig(share=5, max_epochs=2))
    assert mixed_df.columns == docs_df.columns
    assert_rows(mixed_df["doc_id", "text"], [row[:2] for row in rows] * 2)


def test_handles_empty_input(spark):
    assert plan_mix(corpus(spark, []), TRAINING_MIX).count() == 0
    assert mix_documents(corpus(spark, []), TRAINING_MIX).count() == 0


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="negative"):
        MixConfig(weights={("web",): -1})
