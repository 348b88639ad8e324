"""Hierarchical language identification: predict the family, then the language within it.

Both stages use one-vs-one linear support vector machines (SVMs) over hashed character n-grams. A
classifier for two related languages is trained on only those two, so its weights focus on the
features that distinguish them. Spark trains all classifiers in parallel.
"""

from collections.abc import Iterator, Mapping
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickloom.llm.arrays import (
    BatchIterator,
    group_start_mask,
    chunk_batches,
    to_lowercase_code_points,
    sigmoid,
    lengths_to_offsets,
    pack_binary,
    ranges,
    segment_sums,
    unpack_binary,
)
from clickloom.llm.corpus import doc_id, sample_per_class, text_or_empty
from clickloom.workspace import materialize, scratch_scope

UNDETERMINED = "und"

# ISO 639-1 codes by family. An unlisted language is treated as its own family.
FAMILIES = {
    "baltic": "lt lv",
    "celtic": "br cy ga gd",
    "germanic": "af da de en fo fy is lb nb nl nn no sv",
    "indo-aryan": "bn gu hi mr ne pa si ur",
    "iranian": "fa ku ps tg",
    "malayo-polynesian": "id jv mg ms su tl",
    "romance": "ca es fr gl it oc pt ro",
    "semitic": "am ar he mt",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
    "turkic": "az kk ky tk tr tt uz",
    "uralic": "et fi hu",
}

FEATURE_BITS = 15
MAX_NGRAM_LENGTH = 3

# Limits the broadcast size; each classifier takes 128 KiB.
MAX_CLASSIFIERS = 2048

# Maps a class group name (a family or _ROOT_GROUP) to its classes and the weights of its pairwise
# classifiers.
LanguageModel = dict[str, tuple[list[str], np.ndarray]]

_ROOT_GROUP = ""
_MULTIPLIER = np.uint32(0x9E3779B1)
_Features = tuple[np.ndarray, np.ndarray, np.ndarray]


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _extract_features(texts: pa.Array) -> _Features:
    """Return sparse unit vectors of square-rooted n-gram counts as (indices, values, offsets)."""
    code_points, offsets = to_lowercase_code_points(texts, "LM")
    pad_width = MAX_NGRAM_LENGTH - 1
    padded = np.insert(code_points, np.repeat(offsets, pad_width), 0)
    row_prefixes = np.arange(len(offsets), dtype=np.uint32) << FEATURE_BITS
    key_prefixes = np.repeat(row_prefixes[:-1], np.diff(offsets) + pad_width)
    hashes = np.zeros(len(key_prefixes), np.uint32)
    keys = []
    for step in range(MAX_NGRAM_LENGTH):
        hashes = (
            (hashes ^ (hashes >> 15)) + padded[step : step + len(key_prefixes)]
        ) * _MULTIPLIER
        indices = ((hashes >> (32 - FEATURE_BITS)) + step) % (1 << FEATURE_BITS)
        keys.append((key_prefixes | indices)[hashes != 0])
    keys = np.sort(np.concatenate(keys))
    group_starts = np.flatnonzero(group_start_mask(keys))
    counts = np.diff(group_starts, append=len(keys)).astype(np.float32)
    keys = keys[group_starts]
    offsets = np.searchsorted(keys, row_prefixes)
    values = np.sqrt(
        counts / np.repeat(segment_sums(counts, offsets), np.diff(offsets))
    )
    return (keys % (1 << FEATURE_BITS)).astype(np.uint16), values, offsets


def _vectorize_batches(batches: BatchIterator) -> BatchIterator:
    for chunk in chunk_batches(batches):
        indices, values, offsets = _extract_features(chunk["text"])
        batch = chunk.drop_columns("text").append_column(
            "slots", pack_binary(indices, offsets)
        )
        yield batch.append_column("values", pack_binary(values, offsets))


def train_svm(
    features: _Features, labels: np.ndarray, cost: float, tolerance: float = 0.05
) -> np.ndarray:
    """Minimise the squared hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    indices, values, offsets = features
    split_points = offsets[1:-1]
    vectors = list(
        zip(
            np.split(indices.astype(np.intp), split_points),
            np.split(values, split_points),
        )
    )
    weights = np.zeros(1 << FEATURE_BITS)
    duals = np.zeros(len(labels))
    ridge = 0.5 / cost
    rng, max_step = np.random.default_rng(0), np.inf
    while max_step > tolerance:
        max_step = 0.0
        for i in rng.permutation(len(labels)):
            row_indices, row_values = vectors[i]
            gradient = (
                labels[i] * (weights[row_indices] @ row_values) - 1 + ridge * duals[i]
            )
            step = max(-gradient / (1 + ridge), -duals[i])
            if step:
                max_step = max(max_step, abs(step))
                duals[i] += step
                weights[row_indices] += step * labels[i] * row_values
    return weights.astype(np.float32)


def _build_class_groups(
    languages: list[str], families: Mapping[str, str]
) -> dict[str, list[str]]:
    family_by_code = {
        code: family for family, codes in families.items() for code in codes.split()
    }
    languages_by_family = {}
    for language in sorted(languages):
        languages_by_family.setdefault(
            family_by_code.get(language, f"only {language}"), []
        ).append(language)
    return {_ROOT_GROUP: sorted(languages_by_family), **languages_by_family}


def _one_vs_one_labels(
    class_groups: dict[str, list[str]],
) -> Iterator[tuple[str, int, int, str]]:
    """Yield ``(group, pair_index, label, language)`` for both classes of every classifier."""
    for group, classes in class_groups.items():
        for pair_index, pair in enumerate(combinations(classes, 2)):
            for label, class_name in zip((1, -1), pair):
                for language in (
                    class_groups[class_name] if group == _ROOT_GROUP else [class_name]
                ):
                    yield group, pair_index, label, language


def fit_languages(
    docs: DataFrame,
    *,
    families: Mapping[str, str] = FAMILIES,
    max_examples: int = 1000,
    cost: float = 1.0,
) -> LanguageModel:
    """Train a language identification model on ``(doc_id, text, lang)`` rows.

    Up to ``max_examples`` documents are sampled, by a hash of their id, for each language and for
    each class of a binary classifier. Rows with a null language or no letters are ignored, and
    duplicate rows count once.
    """
    spark = docs.sparkSession

    def train_classifier(table: pa.Table) -> pa.Table:
        table = table.sort_by([("sign", "ascending"), ("place", "ascending")])
        indices, offsets = unpack_binary(table["slots"].combine_chunks(), np.uint16)
        values, _ = unpack_binary(table["values"].combine_chunks(), np.float32)
        weights = train_svm((indices, values, offsets), table["sign"].to_numpy(), cost)
        classifier_key = table.select(["tournament", "pair"]).slice(0, 1)
        return classifier_key.append_column("weights", [[weights.tobytes()]])

    valid_df = docs.select(
        doc_id(), F.col("lang").cast("string"), text_or_empty()
    ).filter(_has_letter())
    with scratch_scope():
        examples_df = materialize(
            sample_per_class(valid_df, "lang", max_examples).mapInArrow(
                _vectorize_batches,
                "doc_id long, lang string, slots binary, values binary",
            )
        )
        languages = [
            row.lang for row in examples_df.select("lang").distinct().collect()
        ]
        class_groups = _build_class_groups(languages, families)
        pair_counts = {
            group: len(classes) * (len(classes) - 1) // 2
            for group, classes in class_groups.items()
        }
        if sum(pair_counts.values()) > MAX_CLASSIFIERS:
            raise ValueError(
                "Too many pairs to tell apart; put the languages in families."
            )
        model = {
            group: (
                class_groups[group],
                np.zeros((num_pairs, 1 << FEATURE_BITS), np.float32),
            )
            for group, num_pairs in pair_counts.items()
        }
        if len(languages) < 2:
            return model
        label_table = pa.table(
            list(zip(*_one_vs_one_labels(class_groups))),
            ["tournament", "pair", "sign", "lang"],
        )
        class_window = Window.partitionBy("tournament", "pair", "sign")
        sampling_window = class_window.orderBy(F.hash("doc_id", "slots"), "lang")
        classifiers_df = (
            examples_df.join(spark.createDataFrame(label_table), "lang")
            .repartition(4 * sum(pair_counts.values()), "tournament", "pair")
            .withColumn("place", F.row_number().over(sampling_window))
            .filter(F.col("place") <= max_examples)
            .groupBy("tournament", "pair")
            .applyInArrow(
                train_classifier, "tournament string, pair long, weights binary"
            )
        )
        for group, pair_index, weights in classifiers_df.collect():
            model[group][1][pair_index] = np.frombuffer(weights, np.float32)
    return model


def _predict_one_vs_one(
    num_classes: int, weights: np.ndarray, features: _Features
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's top-voted class and a confidence based on its minimum pairwise margin."""
    indices, values, offsets = features
    votes = np.zeros((num_classes, len(offsets) - 1))
    min_margins = np.full(votes.shape, np.inf)
    for pair, pair_weights in zip(combinations(range(num_classes), 2), weights):
        margins = segment_sums(pair_weights[indices] * values, offsets)
        for class_id, margin in zip(pair, (margins, -margins)):
            votes[class_id] += margin > 0
            min_margins[class_id] = np.minimum(min_margins[class_id], margin)
    # Scale so that the training target, a margin of 1, maps to a confidence of 0.98.
    confidence = sigmoid(4 * min_margins)
    predicted = np.argmax(votes + confidence / 2, axis=0)
    return predicted, confidence[predicted, np.arange(len(predicted))]


def _predict_batches(model: Broadcast, batches: BatchIterator) -> BatchIterator:
    for chunk in chunk_batches(batches):
        families, weights = model.value[_ROOT_GROUP]
        predicted = np.full(len(chunk), UNDETERMINED, object)
        scores = np.zeros(len(chunk))
        if families:
            indices, values, offsets = features = _extract_features(chunk["text"])
            family_ids, family_confidence = _predict_one_vs_one(
                len(families), weights, features
            )
            family_ids[~chunk["has_letter"].to_numpy(zero_copy_only=False)] = -1
            for family_id in np.unique(family_ids[family_ids >= 0]):
                row_ids = np.flatnonzero(family_ids == family_id)
                lengths = np.diff(offsets)[row_ids]
                positions = ranges(offsets[row_ids], lengths)
                languages, weights = model.value[families[family_id]]
                language_ids, language_confidence = _predict_one_vs_one(
                    len(languages),
                    weights,
                    (
                        indices[positions],
                        values[positions],
                        lengths_to_offsets(lengths),
                    ),
                )
                predicted[row_ids] = np.array(languages, object)[language_ids]
                scores[row_ids] = family_confidence[row_ids] * language_confidence
        yield pa.record_batch(
            {"doc_id": chunk["doc_id"], "lang_pred": predicted, "score": scores}
        )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, lang_pred, score)`` for each ``(doc_id, text)`` row, using only its text.

    The score ranges from 0 to 1 and is the product of the family and language confidences.

    * Texts that are null, empty or contain no letters get ``und`` with a score of 0, as do all
      texts if the model was trained on no languages. Long texts are not truncated.
    * Vote ties are broken by minimum pairwise margin, then by name order.
    * Every row gets a prediction, even with a null or duplicate id. Empty input gives empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    texts_df = docs.select(doc_id(), text_or_empty()).withColumn(
        "has_letter", _has_letter()
    )
    return texts_df.mapInArrow(
        partial(_predict_batches, broadcast_model),
        "doc_id long, lang_pred string, score double",
    )
