"""Toxicity scoring with two class-conditional Kneser-Ney bigram models.

Words are split into a stem and a suffix, so that inflected forms of a slur share their counts. Each
class backs off from its bigrams to its continuation counts, and then to counts shared by both
classes. An n-gram gets per-class counts only if its frequency differs significantly between the
classes. All others are pruned into the next backoff level (Siivola et al., 2007), so that a rare,
harmless word is equally likely under both models and doesn't add noise that outweighs the few
discriminative words.
"""

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.arrays import (
    GOLDEN_RATIO_64,
    BatchIterator,
    chunk_batches,
    to_lowercase_code_points,
    hash_spans,
    sigmoid,
    offsets_to_segment_ids,
    runs,
    segment_sums,
)
from clickloom.llm.corpus import doc_id, sample_per_class, text_or_empty
from clickloom.workspace import materialize, materialize_with_metrics, scratch_scope

CLASSES = ("toxic", "ordinary")
DISCOUNT = 0.75
STEM_LENGTH = 4

# Sentinel contexts: the start of a text, and any context (for unigram counts).
_START, _ANY = 0, 1

_COUNT_SCHEMA = "toxic boolean, context long, token long, uses long, texts long"
_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, toxic_likelihood double, ordinary_likelihood double"
)


@dataclass(frozen=True)
class ToxicityModel:
    """Three lookup tables with a column per class, each ending in a default row for unknown keys.

    The probability of a token given its context is ``pairs + contexts * tokens``. ``slope`` and
    ``intercept`` convert the difference in per-token log-likelihoods to log-odds.
    """

    tokens: pd.DataFrame
    contexts: pd.DataFrame
    pairs: pd.DataFrame
    slope: float = 0.0
    intercept: float = 0.0


def _hash_bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the context hashes, the token hashes and each text's offset into those arrays."""
    code_points, offsets = to_lowercase_code_points(texts, "LMN")
    starts, ends = runs(code_points != 0, offsets)
    stem_ends = np.minimum(starts + STEM_LENGTH, ends)
    starts = np.column_stack([starts, stem_ends]).ravel()
    ends = np.column_stack([stem_ends, ends]).ravel()
    nonempty_indices = np.flatnonzero(starts < ends)
    tokens = (
        hash_spans(code_points, starts[nonempty_indices], ends[nonempty_indices]).view(
            np.int64
        )
        + nonempty_indices % 2
    )
    offsets = np.searchsorted(starts[nonempty_indices], offsets)
    contexts = np.append(_START, tokens)
    contexts[offsets] = _START
    return contexts[:-1], tokens, offsets


def _bigram_keys(contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return (contexts.view(np.uint64) * GOLDEN_RATIO_64).view(np.int64) + tokens


def _count_ngrams(batches: BatchIterator) -> BatchIterator:
    """Compute the per-class term and document frequency of each bigram and unigram."""
    group_keys = ["toxic", "context", "token"]
    for chunk in chunk_batches(batches):
        contexts, tokens, offsets = _hash_bigrams(chunk["text"])
        row_indices = offsets_to_segment_ids(offsets)
        for context in (contexts, np.full_like(contexts, _ANY)):
            ngrams = pa.table(
                [chunk["toxic"].take(row_indices), context, tokens, row_indices],
                [*group_keys, "row"],
            )
            counts = ngrams.group_by(group_keys, use_threads=False).aggregate(
                [("row", "count"), ("row", "count_distinct")]
            )
            yield from counts.rename_columns(
                [*group_keys, "uses", "texts"]
            ).to_batches()


def _g_statistic(class_sizes: dict[str, int]) -> Column:
    """Return the G statistic testing whether an n-gram's document rate is equal across classes."""
    doc_freqs = {name: F.col(f"{name}_texts") for name in CLASSES}
    pooled_rate = sum(doc_freqs.values()) / max(1, sum(class_sizes.values()))
    return 2 * sum(
        F.when(
            count > 0, count * F.log(count / (pooled_rate * class_sizes[name]))
        ).otherwise(0)
        for name, count in doc_freqs.items()
    )


def _append_default_row(table: pd.DataFrame, default: object) -> pd.DataFrame:
    default_row = pd.DataFrame(
        [np.broadcast_to(default, len(CLASSES))], [_ANY], CLASSES, dtype=float
    )
    return pd.concat([table.astype(float), default_row]) if len(table) else default_row


def _fit_bigram_models(
    counts: DataFrame, min_significance: float, max_entries: int
) -> ToxicityModel:
    """Fit both models, collecting at most ``max_entries`` each of unigrams and bigrams."""
    classes = list(CLASSES)
    bigrams = counts.where(F.col("context") != _ANY)
    is_significant = F.col("significance") >= min_significance
    ranked_bigrams = bigrams.where(is_significant).orderBy(
        F.desc("significance"), "context", "token"
    )
    top_bigrams = materialize(ranked_bigrams.limit(max_entries))
    context_totals = bigrams.groupBy("context").agg(
        *(F.sum(name).alias(f"{name}_total") for name in classes)
    )
    bigrams_pdf = top_bigrams.join(context_totals, "context").toArrow().to_pandas()
    context_counts = (
        bigrams_pdf[[f"{name}_total" for name in classes]].to_numpy().clip(min=1)
    )
    bigram_probs = (bigrams_pdf[classes] - DISCOUNT).clip(lower=0) / context_counts

    # A token counts once per retained bigram that it ends, and once per occurrence in pruned ones.
    absorbed_counts = top_bigrams.groupBy("token").agg(
        *(
            F.sum(F.greatest(F.col(name) - 1, F.lit(0))).alias(f"{name}_absorbed")
            for name in classes
        )
    )
    unigrams = counts.where(F.col("context") == _ANY).join(
        absorbed_counts, "token", "left"
    )
    unigrams = unigrams.withColumns(
        {
            name: F.col(name) - F.coalesce(f"{name}_absorbed", F.lit(0))
            for name in classes
        }
    )
    n_classes_present = sum((F.col(name) > 0).cast("long") for name in classes)
    shared_count = F.when(is_significant, n_classes_present).otherwise(
        sum(map(F.col, classes))
    )
    unigrams, totals = materialize_with_metrics(
        unigrams.select(
            "token",
            *classes,
            is_significant.alias("telling"),
            shared_count.alias("shared"),
        ),
        types=F.count("*") + 1,
        **{name: F.greatest(F.sum(name), F.lit(1)) for name in (*classes, "shared")},
    )
    top_unigrams = unigrams.orderBy(F.desc("telling"), F.desc("shared"), "token").limit(
        max_entries
    )
    unigrams_pdf = top_unigrams.toArrow().to_pandas().set_index("token")
    shared_probs = (unigrams_pdf["shared"] - DISCOUNT) / totals["shared"]
    floor_prob = (1 - shared_probs.sum()) / totals["types"]
    per_class_probs = (
        (unigrams_pdf[classes] - DISCOUNT)
        .clip(lower=0)
        .mul(unigrams_pdf["telling"], axis=0)
    )
    per_class_probs /= [totals[name] for name in classes]
    backoff_weights = 1 - per_class_probs.sum().to_numpy()
    bigram_keys = _bigram_keys(
        bigrams_pdf["context"].to_numpy(), bigrams_pdf["token"].to_numpy()
    )
    return ToxicityModel(
        tokens=_append_default_row(
            per_class_probs + np.outer(shared_probs + floor_prob, backoff_weights),
            floor_prob * backoff_weights,
        ),
        contexts=_append_default_row(
            1 - bigram_probs.groupby(bigrams_pdf["context"]).sum(), 1
        ),
        pairs=_append_default_row(bigram_probs.set_index(bigram_keys), 0),
    )


def _compute_log_likelihoods(
    tables: Broadcast, batches: BatchIterator
) -> BatchIterator:
    def look_up(table: pd.DataFrame, keys: np.ndarray) -> np.ndarray:
        return table.to_numpy()[table.index.get_indexer(keys)]

    for chunk in chunk_batches(batches):
        unigram_probs, backoff_weights, bigram_probs = tables.value
        contexts, tokens, offsets = _hash_bigrams(chunk["text"])
        probs = look_up(backoff_weights, contexts) * look_up(unigram_probs, tokens)
        probs += look_up(bigram_probs, _bigram_keys(contexts, tokens))
        token_counts = np.diff(offsets)
        mean_log_probs = segment_sums(np.log(probs), offsets).T / np.maximum(
            token_counts, 1
        )
        column_names = [
            "doc_id",
            "n_tokens",
            *(f"{name}_likelihood" for name in CLASSES),
        ]
        yield pa.record_batch(
            [chunk["doc_id"], token_counts, *mean_log_probs], column_names
        )


def _calibrate_model(
    model: ToxicityModel, examples: pd.DataFrame, prior: float
) -> ToxicityModel:
    """Fit the slope and intercept with Platt scaling, then correct for the class prior."""
    is_toxic = examples["toxic"].to_numpy(bool)
    n_positive = is_toxic.sum()
    n_negative = (~is_toxic).sum()
    weights = np.zeros(2)
    if n_positive and n_negative:
        targets = np.where(
            is_toxic, (n_positive + 1) / (n_positive + 2), 1 / (n_negative + 2)
        )
        features = np.column_stack([examples["evidence"], np.ones(len(is_toxic))])
        for _ in range(100):
            probs = sigmoid(features @ weights)
            hessian = features.T * (probs * (1 - probs)) @ features + 1e-6 * np.eye(2)
            weights += 0.5 * np.linalg.solve(hessian, features.T @ (targets - probs))
        # A text with no evidence must never score higher than the prior.
        weights[1] = min(weights[1] - np.log(n_positive / n_negative), 0)
    intercept = weights[1] + np.log(prior / (1 - prior))
    return replace(model, slope=float(weights[0]), intercept=float(intercept))


def _bounded_log_likelihood_ratio() -> Column:
    # Bound the ratio so that extremely toxic outliers don't flatten the calibration curve.
    return F.tanh(4 * (F.col("toxic_likelihood") - F.col("ordinary_likelihood")))


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 10_000,
    max_entries: int = 200_000,
    min_significance: float = 15.0,
) -> ToxicityModel:
    """Train a model on ``docs`` (doc_id, text) with the 0/1 ``labels`` (doc_id, toxic).

    At most ``max_examples`` documents per class are used, sampled by a hash of their id. The model
    stores at most ``max_entries`` unigrams and as many bigrams; the rest are handled by backoff.
    ``min_significance`` is the minimum G statistic for an n-gram to get per-class counts.

    Labels with a null field or no matching document are ignored. An id with conflicting labels is
    treated as toxic, and duplicate rows count once. If either class has no examples, every text
    gets the same score: the fraction of toxic labels, smoothed with pseudocounts of one toxic and
    two ordinary labels.
    """
    doc_labels = labels.select(
        doc_id(), (F.col("toxic").cast("int") != 0).alias("toxic")
    ).dropna()
    with scratch_scope():
        doc_labels, label_metrics = materialize_with_metrics(
            doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")),
            prior=(F.count_if("toxic") + 1) / (F.count("*") + 3),
        )
        sampled_labels = F.broadcast(
            materialize(sample_per_class(doc_labels, "toxic", max_examples))
        )
        class_predicates = dict(zip(CLASSES, (F.col("toxic"), ~F.col("toxic"))))
        examples, class_sizes = materialize_with_metrics(
            docs.select(doc_id(), text_or_empty())
            .join(sampled_labels, "doc_id")
            .groupBy("text", "toxic")
            .agg(F.min("doc_id").alias("doc_id")),
            **{
                name: F.count_if(predicate)
                for name, predicate in class_predicates.items()
            },
        )
        agg_exprs = [
            F.sum(F.when(predicate, F.col(count_column)).otherwise(0)).alias(
                name + suffix
            )
            for name, predicate in class_predicates.items()
            for count_column, suffix in (("uses", ""), ("texts", "_texts"))
        ]
        counts = materialize(
            examples.mapInArrow(_count_ngrams, _COUNT_SCHEMA)
            .groupBy("context", "token")
            .agg(*agg_exprs)
            .select(
                "context",
                "token",
                *CLASSES,
                _g_statistic(class_sizes).alias("significance"),
            )
        )
        model = _fit_bigram_models(counts, min_significance, max_entries)
        scored_examples = score_toxicity(examples, model).join(sampled_labels, "doc_id")
        calibration_df = scored_examples.groupBy("doc_id", "toxic").agg(
            F.max(_bounded_log_likelihood_ratio()).alias("evidence")
        )
        return _calibrate_model(
            model, calibration_df.toArrow().to_pandas(), label_metrics["prior"]
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return both per-token log-likelihoods and a ``score`` in [0, 1] per ``(doc_id, text)`` row.

    The score depends only on the text, so identical texts get identical scores. Null and empty
    texts have no tokens and log-likelihoods of 0, favouring neither class. Long texts are not
    truncated. Every row gets a result, including rows with a null or duplicate id. Empty input
    returns an empty DataFrame.
    """
    tables = docs.sparkSession.sparkContext.broadcast(
        (model.tokens, model.contexts, model.pairs)
    )
    log_odds = model.slope * _bounded_log_likelihood_ratio() + model.intercept
    return (
        docs.select(doc_id(), text_or_empty())
        .mapInArrow(partial(_compute_log_likelihoods, tables), _SCORE_SCHEMA)
        .withColumn("score", 1 / (1 + F.exp(-log_odds)))
    )
