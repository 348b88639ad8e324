"""Jobs that run each corpus operator on a directory of tables with its production settings.

The directory contains ``documents`` (doc_id, text, lang, source), ``benchmark`` (item_id, text) and
``labels`` (doc_id, toxic), each stored as ``<table>.parquet``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.llm.arc import convert_arc
from clickloom.llm.decontamination import flag_contaminated
from clickloom.llm.language import fit_languages, identify_languages
from clickloom.llm.license_templates import KEY_PHRASES
from clickloom.llm.licenses import scan_licenses
from clickloom.llm.mixing import MixConfig, plan_mix
from clickloom.llm.near_duplicates import find_near_duplicates
from clickloom.llm.quality import evaluate_quality
from clickloom.llm.repeats import remove_repeats
from clickloom.llm.shards import write_training_shards
from clickloom.llm.toxicity import fit_toxicity, score_toxicity
from clickloom.workspace import resolve_output_path

# Use a budget of 80% of all tokens, upweighting curated sources relative to web data.
TRAINING_MIX = MixConfig(
    domains={
        **dict.fromkeys(("src1", "src2", "src3", "src4"), "reference"),
        **dict.fromkeys(("src5", "src6", "src7", "src8", "src9"), "news"),
    },
    weights={
        ("web",): 5,
        ("reference",): 3,
        ("news",): 2,
        ("web", "en"): 3,
        ("reference", "en"): 3,
        ("news", "en"): 3,
    },
    share=0.8,
    max_epochs=2,
)


def read_corpus_table(
    spark: SparkSession, source: str, table: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{source}/{table}.parquet")


def held_out() -> Column:
    """Flag the 20% of documents that are held out for evaluation and never used for training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0).alias("held_out")


def archive_conversion(
    spark: SparkSession, source: str, *, destination: str | None = None
) -> DataFrame:
    """Recursively convert the ARC archives in ``source`` to WARC and return one row per record."""
    reader = spark.read.options(
        pathGlobFilter="*.{arc,arc.gz}", recursiveFileLookup=True
    )
    archives = reader.load(source, "binaryFile").select("path")
    return convert_arc(archives, resolve_output_path(spark, destination, "warc"))


def license_scan(spark: SparkSession, source: str) -> DataFrame:
    """Label each document with the licenses it mentions or quotes.

    The ``base`` columns and word positions only cover key phrase matches. ``score`` is the
    similarity of the best match, or 0 if there is none.
    """

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    matches = F.col("matches")
    phrase_matches = F.filter(
        matches,
        lambda match: match["name"].isin([phrase.name for phrase in KEY_PHRASES]),
    )
    return scan_licenses(read_corpus_table(spark, source)).select(
        "doc_id",
        "n_words",
        F.size(phrase_matches).cast("long").alias("n_base"),
        F.array_min(phrase_matches["start"]).alias("first_word"),
        F.array_max(phrase_matches["start"]).alias("last_word"),
        format_labels(phrase_matches).alias("base_labels"),
        format_labels(matches).alias("labels"),
        F.coalesce(F.array_max(matches["similarity"]), F.lit(0.0)).alias("score"),
    )


def source_mix(spark: SparkSession, source: str) -> DataFrame:
    """Return the training mix, with one row per sampled document and epoch."""
    return plan_mix(read_corpus_table(spark, source), TRAINING_MIX).drop("key")


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Compute statistics for each document and flag base rule failures and outliers."""
    return evaluate_quality(read_corpus_table(spark, source)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "distance",
    )


def training_shards(
    spark: SparkSession,
    source: str,
    *,
    destination: str | None = None,
    vocabulary: str | None = None,
) -> DataFrame:
    """Write all documents as token shards in training order and return one row per sequence."""
    output_dir = resolve_output_path(spark, destination, "training_shards")
    return write_training_shards(
        read_corpus_table(spark, source), output_dir, vocabulary=vocabulary
    )


def benchmark_leaks(spark: SparkSession, source: str) -> DataFrame:
    """Report whether and where each document overlaps with a benchmark item."""
    return flag_contaminated(
        read_corpus_table(spark, source), read_corpus_table(spark, source, "benchmark")
    )


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Fit a toxicity classifier on the training split's labels and score every document."""
    docs = read_corpus_table(spark, source)
    model = fit_toxicity(
        docs, read_corpus_table(spark, source, "labels").filter(~held_out())
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs, model).select("doc_id", held_out(), "score", predicted)


def repeat_removal(spark: SparkSession, source: str) -> DataFrame:
    """Remove substrings of at least 50 bytes found in an earlier document and hash the rest."""
    return remove_repeats(read_corpus_table(spark, source), min_length=50).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def language_predictions(spark: SparkSession, source: str) -> DataFrame:
    """Fit a language classifier on the training split and predict every document's language."""
    docs = read_corpus_table(spark, source)
    model = fit_languages(docs.filter(~held_out()))
    return identify_languages(docs, model).select(
        "doc_id", held_out(), "lang_pred", "score"
    )


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group documents into connected components at 85% similarity, keeping each one's lowest id."""
    return find_near_duplicates(read_corpus_table(spark, source), min_percent=85).drop(
        "key"
    )
