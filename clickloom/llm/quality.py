"""Quality filtering: reject documents that are outliers for their language and source."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickloom.llm.corpus import (
    NON_WHITESPACE_PATTERN,
    doc_id,
    let,
    text_or_empty,
    extract_words,
)
from clickloom.llm.mcd import chi_square_quantile, fit_mcd, squared_mahalanobis_distance
from clickloom.operators.joins import salted_join
from clickloom.workspace import materialize

WINDOW_WORDS = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

_SYMBOL_PATTERN = "[#*$%&|<>]"
_LOW_32_BITS_MASK = 2**32 - 1


def _keep_duplicate_items(items: Column, value: Callable[[Column], Column]) -> Column:
    """Sort ``items`` and keep those with the same ``value`` as an adjacent item."""

    def filter_sorted(sorted_items: Column) -> Column:
        return F.filter(
            sorted_items,
            lambda item, i: (value(item) == value(F.get(sorted_items, i - 1)))
            | (value(item) == value(F.get(sorted_items, i + 1))),
        )

    return let(F.sort_array(items), filter_sorted)


def _count_repeated_words(words: Column) -> Column:
    """Count the ``words`` covered by an n-gram that occurs more than once.

    Candidates are found cheaply by sorting longs that pack an n-gram's hash into the high bits and
    its start index into the low bits. Only those candidates are then compared by their words.
    """

    def ngram_at(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(WINDOW_WORDS)]

    def pack_ngram(start: Column) -> Column:
        return F.shiftleft(F.hash(*ngram_at(start)).cast("long"), 32) + start

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND(_LOW_32_BITS_MASK).cast("int")
        return F.struct(
            F.concat_ws(" ", *ngram_at(start)).alias("words"), start.alias("start")
        )

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = F.transform(
            starts,
            lambda start, i: F.least(F.lit(WINDOW_WORDS), start - F.get(starts, i - 1)),
        )
        return F.aggregate(new_word_counts, F.lit(0), lambda acc, x: acc + x)

    packed_ngrams = F.transform(
        F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS), pack_ngram
    )
    candidates = _keep_duplicate_items(
        packed_ngrams, lambda packed: F.shiftright(packed, 32)
    )
    repeats = _keep_duplicate_items(
        F.transform(candidates, unpack_ngram), lambda item: item["words"]
    )
    count = let(F.sort_array(repeats["start"]), count_covered_words)
    return F.when(F.size(words) > WINDOW_WORDS, count).otherwise(0)


def text_statistics(docs: DataFrame, passthrough: Column) -> DataFrame:
    """Count each row's words, lines, character classes and repetitions, keeping ``passthrough``."""
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    tokenized = docs.select(
        passthrough.alias("carried"),
        F.col("lang").cast("string"),
        F.col("source").cast("string"),
        text_or_empty(),
        extract_words(text_or_empty()).alias("words"),
        F.filter(
            F.split(text_or_empty(), "\n"),
            lambda line: line.rlike(NON_WHITESPACE_PATTERN),
        ).alias("lines"),
    )
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count(text, F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": let(words, _count_repeated_words),
        "n_lines": F.size(lines),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_punctuation": F.regexp_count(text, F.lit(r"\p{Punct}")),
    }
    count_cols = (count.cast("long").alias(name) for name, count in counts.items())
    return tokenized.select("carried", "lang", "source", *count_cols)


def _scaled_features() -> list[Column]:
    """Return variance-stabilized features, scaled so that a difference of 1 is negligible."""

    def sqrt_ratio(numerator: str, denominator: str, smoothing: int) -> Column:
        # Smoothing prevents a single unusual word or line from making a short text an outlier.
        return F.sqrt(F.col(numerator) / (F.col(denominator) + smoothing))

    return [
        F.log((F.col("word_chars") + 100) / (F.col("n_words") + 20)) / 0.06,
        sqrt_ratio("n_symbols", "word_chars", 100) / 0.025,
        sqrt_ratio("n_capitals", "word_chars", 100) / 0.04,
        sqrt_ratio("n_punctuation", "word_chars", 100) / 0.03,
        sqrt_ratio("n_dup_lines", "n_lines", 4) / 0.12,
        sqrt_ratio("n_repeat_words", "n_words", 20) / 0.1,
    ]


def _peer_groups() -> list[Column]:
    """Return a row's group keys at each level: language and source, language, and corpus."""
    null_string = F.lit(None).cast("string")
    levels = [
        (F.col("lang"), F.col("source")),
        (F.col("lang"), null_string),
        (null_string, null_string),
    ]
    return [
        F.struct(
            F.lit(level).alias("level"), lang.alias("lang"), source.alias("source")
        )
        for level, (lang, source) in enumerate(levels)
    ]


def _select_reference_groups(df: DataFrame, min_group: int) -> DataFrame:
    """Map each language and source (``own``) to the most specific ``group`` with enough rows."""
    groups = _peer_groups()
    counts = df.groupBy("lang", "source").count()
    candidates = counts.select(
        groups[0].alias("own"), "count", F.explode(F.array(*groups)).alias("group")
    )
    group_sizes = candidates.groupBy("group").agg(F.sum("count").alias("size"))
    eligible = candidates.join(group_sizes.filter(F.col("size") >= min_group), "group")
    return eligible.groupBy("own").agg(F.min("group").alias("group"))


def _compute_quality_flags(
    docs: DataFrame,
    passthrough: Column,
    *,
    significance: float = 1e-4,
    support: float = 0.6,
    min_group: int = 50,
) -> DataFrame:
    """Compute statistics and flags. ``passthrough`` is materialized but only read at the end."""
    feature_cols = _scaled_features()
    dimensions = len(feature_cols)
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    statistics = materialize(text_statistics(docs, passthrough))
    features = statistics.select(
        "*",
        ((F.col("n_words") < MIN_WORDS) | too_repetitive).alias("base_failed"),
        F.array(*feature_cols).alias("point"),
        _peer_groups()[0].alias("own"),
        F.xxhash64("_metadata.file_name", "_metadata.row_index").alias("address"),
    )
    base_passed = features.filter(~F.col("base_failed"))

    reference_groups = materialize(_select_reference_groups(base_passed, min_group))
    memberships = base_passed.select(
        "point", F.explode(F.array(*_peer_groups())).alias("group")
    )
    points = materialize(
        salted_join(memberships, reference_groups.select("group").distinct(), ["group"])
    )
    estimates = materialize(
        reference_groups.join(fit_mcd(points, dimensions, support=support), "group")
    )

    max_distance = chi_square_quantile(1 - significance, dimensions) ** 0.5
    is_outlier = F.coalesce(F.col("distance") > max_distance, F.lit(False))
    return (
        salted_join(features, estimates, ["own"], "left", salt_by=["address"])
        .withColumn("distance", F.sqrt(F.abs(squared_mahalanobis_distance(dimensions))))
        .withColumn("kept", ~F.col("base_failed") & ~is_outlier)
        .select(*statistics.columns, "base_failed", "distance", "kept")
    )


def evaluate_quality(docs: DataFrame, **options: float) -> DataFrame:
    """Return text statistics and quality flags for each ``(doc_id, text, lang, source)`` row.

    A text fails the base rules (``base_failed``) if it has fewer than ten words or if more than 20%
    of them are in repeated 5-grams. For each language and source, a robust MCD estimate is fitted
    on the most concentrated ``support`` fraction of the remaining texts. Those texts are ``kept``
    unless the p-value of their Mahalanobis ``distance`` is below ``significance``. The ``options``
    default to ``support=0.6``, ``significance=0.0001`` and ``min_group=50``.

    * A source with fewer than ``min_group`` passing texts falls back to its language's estimate,
      and a language that small falls back to the corpus. If the corpus is also too small, the
      distance is null and only the base rules apply.
    * Null languages and sources are treated as regular values. Null and empty texts have no words,
      so they fail. Long texts are not truncated.
    * Every row gets its own result, even with a null or duplicate id. Duplicate rows are all
      counted, and identical statistics within a group get the same flags. Empty input produces
      empty output.
    """
    return _compute_quality_flags(docs, doc_id(), **options).withColumnRenamed(
        "carried", "doc_id"
    )


def drop_low_quality(docs: DataFrame, **options: float) -> DataFrame:
    """Return the rows that ``evaluate_quality`` keeps, with all their columns.

    Texts are not shuffled unless there are too many groups to broadcast their estimates.
    """
    return (
        _compute_quality_flags(docs, F.struct("*"), **options)
        .filter("kept")
        .select("carried.*")
    )
