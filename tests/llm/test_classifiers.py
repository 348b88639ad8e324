"""Tests for toxicity scoring and language identification, evaluated on held-out documents."""

import numpy as np
import pytest

from clickloom.llm import toxicity
from clickloom.llm.corpus import sample_per_class
from clickloom.llm.language import fit_languages, identify_languages
from clickloom.llm.queries import language_predictions, toxicity_scores
from clickloom.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.support import collect_by_doc_id, corpus, generate_text, table
from tests.support import assert_rows, make_df

# Synthetic syllables. The first three languages differ by only one syllable.
SYLLABLES = {
    "da": "ska ne de vi ho ler øj",
    "no": "ska ne de vi ho ler øy",
    "sv": "ska ne de vi ho ler öj",
    "it": "zio ne gli ta mo chi",
    "unlisted": "кра ми то ну",
}


def labels(spark, rows):
    return make_df(
        spark, "doc_id long, toxic int, text string", [(*row, "own") for row in rows]
    )


def rude(number):
    """Generate synthetic text containing one of many variants of a fictional insult."""
    return f"{generate_text(number, 20)} grrz{generate_text(number, 1)} go away {generate_text(-number, 20)}"


def make_non_toxic_text(number):
    return f"{generate_text(number, 14)} go {generate_text(-number, 14)} away {generate_text(number + 0.5, 13)}"


def test_sample_size_is_capped_per_class(spark):
    rows = [(n, "text", "large") for n in range(500)]
    rows += [(7, "text", "small"), (8, "text", None)] * 2
    sampled_df = sample_per_class(corpus(spark, rows), "lang", 40)
    assert_rows(sampled_df.groupBy("lang").count(), [("large", 40), ("small", 1)])


def test_toxicity_recall_and_false_positive_rate_on_held_out_documents(
    spark, large_sample
):
    scores = collect_by_doc_id(toxicity_scores(spark, large_sample))
    labelled = [
        (scores[row["doc_id"]], row["toxic"]) for row in table(large_sample, "labels")
    ]
    assert len(scores) == len(table(large_sample, "documents"))
    assert (
        np.mean([row.predicted for row, toxic in labelled if row.held_out and toxic])
        >= 0.85
    )
    assert (
        np.mean(
            [row.predicted for row, toxic in labelled if row.held_out and not toxic]
        )
        <= 0.01
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rows = [(n, rude(n) if n % 4 == 0 else make_non_toxic_text(n)) for n in range(200)]
    label_rows = [(n, int(n % 4 == 0)) for n in range(205)] + [
        (None, 1),
        (1, None),
        (4, 1),
        (8, 0),
    ]
    return fit_toxicity(
        corpus(spark, [*rows, *rows[:9], (201, None)]), labels(spark, label_rows)
    )


def test_token_probabilities_sum_to_one_per_class_and_context(toxicity_model):
    unigrams = toxicity_model.tokens
    contexts = toxicity_model.contexts
    bigrams = toxicity_model.pairs
    assert len(contexts) > 1
    for context, backoff in contexts.iterrows():
        keys = toxicity._bigram_keys(
            np.full(len(unigrams), context), unigrams.index.to_numpy()
        )
        total_prob = backoff * unigrams.sum() + bigrams.reindex(keys).sum()
        assert total_prob.tolist() == pytest.approx([1, 1])


def test_scores_toxicity_of_unseen_variants_and_edge_cases(spark, toxicity_model):
    toxic = [(1, rude(1000)), (1, rude(1000)), (None, rude(1001).upper(), None, None)]
    toxic.append((2, " ".join(map(rude, range(2000, 3500)))))
    non_toxic = [
        (3, None),
        (4, ""),
        (5, "?!"),
        (6, generate_text(1002, 42)),
        (7, "never seen before"),
    ]
    scores_df = score_toxicity(corpus(spark, toxic + non_toxic), toxicity_model)
    expected = [(row[0], row in toxic) for row in toxic + non_toxic]
    assert_rows(scores_df.select("doc_id", scores_df.score >= 0.5), expected)
    assert score_toxicity(corpus(spark, []), toxicity_model).count() == 0


@pytest.mark.parametrize(("marks", "prior"), [([], 1 / 3), ([(1, 0), (2, 0)], 1 / 5)])
def test_score_falls_back_to_prior_when_a_class_is_missing(spark, marks, prior):
    docs_df = corpus(spark, [(1, "some text"), (2, None)])
    scores_df = score_toxicity(docs_df, fit_toxicity(docs_df, labels(spark, marks)))
    assert_rows(scores_df["doc_id", "score"], [(1, prior), (2, prior)])


def test_language_accuracy_on_held_out_documents(spark, sample):
    predictions = collect_by_doc_id(language_predictions(spark, sample))
    labelled = [
        (predictions[row["doc_id"]], row["lang"]) for row in table(sample, "documents")
    ]
    assert (
        np.mean([row.lang_pred == lang for row, lang in labelled if row.held_out])
        >= 0.97
    )
    assert all(0 <= row.score <= 1 for row in predictions.values())


def test_identifies_closely_related_languages_and_handles_edge_cases(spark):
    def make_documents(doc_ids):
        return [
            (n, generate_text(n, 30, SYLLABLES[lang]), lang)
            for n in doc_ids
            for lang in SYLLABLES
        ]

    edge_cases = [(None, "text", None), (1, None, "xx"), (2, "123", "yy")]
    model = fit_languages(corpus(spark, make_documents(range(40)) * 2 + edge_cases))
    assert model[""][0] == ["germanic", "only unlisted", "romance"]
    assert model["germanic"][0] == ["da", "no", "sv"] and len(model["germanic"][1]) == 3

    unseen = [
        (n, text, lang)
        for n, (_, text, lang) in enumerate(make_documents(range(100, 110)))
    ]
    unseen += [unseen[0], (None, generate_text("long", 60_000, SYLLABLES["sv"]), "sv")]
    unseen += [(-1, None, "und"), (-2, "", "und"), (-3, "12 + 3 ́", "und")]
    predictions_df = identify_languages(
        corpus(spark, [row[:2] for row in unseen]), model
    )
    assert_rows(
        predictions_df["doc_id", "lang_pred"],
        [(doc_id, lang) for doc_id, _, lang in unseen],
    )


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0.0)), ([(1, "a", "de")], ("de", 1.0))]
)
def test_handles_empty_or_single_language_training_set(spark, rows, expected):
    model = fit_languages(corpus(spark, rows))
    assert_rows(
        identify_languages(corpus(spark, [(5, "text")]), model), [(5, *expected)]
    )
    assert identify_languages(corpus(spark, []), model).count() == 0
