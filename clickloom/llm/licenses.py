"""License detection by diagonal voting, implemented with DataFrame operations.

Each word n-gram in a document is hashed and joined to the matching template n-grams. A hit votes
for a diagonal: the document position at which the template would start. An unmodified notice puts
all its votes on one diagonal, and each inserted or deleted word shifts later votes to an adjacent
one. Nearby diagonals are merged, and the span they cover is verified by word-level edit distance.

The full texts are scanned once and never shuffled, because each vote carries its context words.
"""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickloom.llm.corpus import ascii_lower, row_key, text_or_empty, extract_words
from clickloom.llm.license_templates import TEMPLATES, LicenseTemplate

# Matches runs of digits, lowercase letters and non-ASCII characters.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# These limit the broadcast size and ensure each template word can be encoded as one character.
MAX_TOTAL_TEMPLATE_WORDS = 1_000_000
MAX_WORDS_PER_TEMPLATE = 50_000


def _build_template_table(
    spark: SparkSession,
    templates: Sequence[LicenseTemplate],
    ngram_size: int,
    max_shift: int,
) -> tuple[DataFrame, list[int]]:
    """Return the template DataFrame and its n-gram widths. A short template is a single n-gram."""
    lengths = [
        len(re.findall(WORD_PATTERN, template.text.encode().lower().decode()))
        for template in templates
    ]
    if not lengths or not all(lengths):
        raise ValueError("A scan needs templates, and each of them needs a word.")
    if max(lengths) > MAX_WORDS_PER_TEMPLATE or sum(lengths) > MAX_TOTAL_TEMPLATE_WORDS:
        raise ValueError("The templates are too long for one scan.")
    rows = []
    for template_id, (template, length) in enumerate(zip(templates, lengths)):
        max_edits = math.floor(length * (1 - template.min_similarity) + 1e-9)
        fields = {
            "template": template_id,
            "name": template.name,
            "label": template.label,
            "wording": template.text,
            "width": min(ngram_size, length),
            "max_edits": max_edits,
            "max_shift": min(max_shift, max_edits),
        }
        rows.append(
            F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))
        )
    templates_df = spark.range(1, numPartitions=1).select(F.inline(F.array(*rows)))
    widths = sorted({min(ngram_size, length) for length in lengths})
    return (
        templates_df.withColumn(
            "wording", extract_words(ascii_lower(F.col("wording")), WORD_PATTERN)
        ),
        widths,
    )


def _ngram_hash(words_col: str, start_col: str, width: int) -> Column:
    return F.xxhash64(
        *(F.get(words_col, F.col(start_col) + step) for step in range(width))
    )


def _find_ngram_hits(
    docs: DataFrame, templates_df: DataFrame, widths: list[int], context_size: int
) -> DataFrame:
    """Return one row per n-gram hit.

    Each document's first position gets a row even without a hit, to retain unmatched documents.
    """

    def full_ngram_hash(words_col: str, start_col: str) -> Column:
        return F.coalesce(
            *(
                F.when(F.col("width") == n, _ngram_hash(words_col, start_col, n))
                for n in widths
            )
        )

    last_start = F.size("wording") - F.col("width")
    template_ngrams_df = templates_df.withColumn(
        "place", F.explode(F.sequence(F.lit(0), last_start))
    ).select(
        "template",
        "place",
        "width",
        _ngram_hash("wording", "place", widths[0]).alias("opening"),
        full_ngram_hash("wording", "place").alias("gram"),
    )
    words_df = docs.select(
        row_key(),
        extract_words(ascii_lower(text_or_empty()), WORD_PATTERN).alias("words"),
    )
    words_df = words_df.select(
        "*", F.posexplode_outer("words").alias("position", "word")
    )
    # Use the shortest n-gram as the join key so that one join covers all widths.
    join_condition = (
        _ngram_hash("words", "position", widths[0]) == F.col("opening")
    ) & (full_ngram_hash("words", "position") == F.col("gram"))
    is_hit = F.col("template").isNotNull()
    vote = F.struct(
        "position", F.slice("words", F.col("position") + 1, context_size).alias("words")
    )
    return (
        words_df.join(F.broadcast(template_ngrams_df), join_condition, "left")
        .filter(is_hit | (F.coalesce("position", F.lit(0)) == 0))
        .select(
            "key",
            F.size("words").alias("n_words"),
            "template",
            (F.col("position") - F.col("place")).alias("diagonal"),
            F.when(is_hit, vote).alias("vote"),
        )
    )


def _merge_diagonals(votes_df: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Group votes by diagonal, then merge nearby diagonals into clusters."""
    group_cols = ["key", "n_words", "template"]
    diagonals_df = votes_df.groupBy(*group_cols, "diagonal").agg(
        F.collect_set("vote").alias("votes")
    )
    diagonal_window = Window.partitionBy(*group_cols).orderBy("diagonal")
    is_new_cluster = F.col("diagonal") - F.lag("diagonal").over(
        diagonal_window
    ) > F.col("max_shift")
    return (
        diagonals_df.repartition("key")
        .join(
            F.broadcast(templates_df.select("template", "max_shift")),
            "template",
            "left",
        )
        .withColumn("apart", is_new_cluster)
        .withColumn("cluster", F.count_if("apart").over(diagonal_window))
        .groupBy(*group_cols, "cluster")
        .agg(F.sort_array(F.flatten(F.collect_list("votes"))).alias("votes"))
    )


def _encode_words_as_chars(words: Column) -> Column:
    """Encode each distinct template word as a unique character; all other words share one more."""

    def to_hex_code(word: Column) -> Column:
        return F.lpad(
            F.hex(F.coalesce(F.array_position("wording", word), F.lit(0)) + 1), 4, "0"
        )

    return F.decode(
        F.unhex(F.array_join(F.transform(words, to_hex_code), "")), "UTF-16BE"
    )


def _verify_matches(clusters_df: DataFrame) -> DataFrame:
    """Add a ``match`` column for each cluster's span, null if it exceeds ``max_edits``."""
    votes = F.col("votes")
    template_length = F.size("wording")

    def slice_to_next_vote(vote: Column, index: Column) -> Column:
        count = F.coalesce(
            F.get(votes, index + 1)["position"] - vote["position"], F.col("width")
        )
        null_padding = F.array_repeat(
            F.lit(None).cast("string"), count - F.size(vote["words"])
        )
        return F.concat(F.slice(vote["words"], 1, count), null_padding)

    # Each edit affects at most `width` n-grams, which gives a lower bound on a match's vote count.
    has_enough_votes = F.size(votes) >= template_length + 1 - F.col("width") * (
        F.col("max_edits") + 1
    )
    span = F.flatten(F.transform(votes, slice_to_next_vote))
    edits = F.when(
        has_enough_votes,
        F.levenshtein(
            _encode_words_as_chars(span), _encode_words_as_chars(F.col("wording"))
        ),
    )
    match = F.struct(
        F.array_min(votes["position"]).cast("long").alias("start"),
        (F.array_max(votes["position"]) + F.col("width")).cast("long").alias("end"),
        "name",
        "label",
        (1 - F.col("edits") / template_length).alias("similarity"),
    )
    is_match = F.col("edits") <= F.col("max_edits")
    return clusters_df.withColumn("edits", edits).withColumn(
        "match", F.when(is_match, match)
    )


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    *,
    ngram_size: int = 3,
    max_shift: int = 8,
) -> DataFrame:
    """Match each document against ``templates`` and return ``(doc_id, n_words, matches)``.

    Each match has zero-based ``start`` and exclusive ``end`` word positions, the template's
    ``name`` and ``label``, and a ``similarity`` of 1 - edit distance / template word count. ASCII
    case and punctuation are ignored. A match requires at least one exact n-gram of ``ngram_size``
    words, and tolerates up to ``max_shift`` inserted or deleted words at any one position. Words
    further than that from any matching n-gram count as edits.

    * Null and empty texts have no words and no matches. Long texts are not truncated.
    * Overlapping matches from different templates are all returned, sorted by start, end and name.
    * Rows are deduplicated by id and text, and null ids are treated as regular ids.
      Empty input gives empty output.
    """
    templates_df, widths = _build_template_table(
        docs.sparkSession, templates, ngram_size, max_shift
    )
    clusters_df = _merge_diagonals(
        _find_ngram_hits(docs, templates_df, widths, ngram_size + max_shift),
        templates_df,
    )
    return (
        _verify_matches(clusters_df.join(F.broadcast(templates_df), "template", "left"))
        .groupBy("key", "n_words")
        .agg(F.sort_array(F.collect_list("match")).alias("matches"))
        .select("key.doc_id", F.col("n_words").cast("long"), "matches")
    )
