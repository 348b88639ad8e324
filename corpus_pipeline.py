"""Pipeline that converts raw documents into token shards in training order.

Each stage consumes the previous stage's output, and all but the last return ``documents`` rows.
Intermediate results are materialized, so no stage is recomputed or depends on a live executor.

Each operator documents its edge cases. In summary: null and empty texts fail the quality rules,
long texts are not truncated, duplicate rows are deduplicated, nulls in other columns are treated as
ordinary values, extra columns pass through regardless of name, and empty input produces no shards.
"""

from pyspark.sql import DataFrame, SparkSession

from clickloom.llm.decontamination import drop_contaminated
from clickloom.llm.mixing import mix_documents
from clickloom.llm.near_duplicates import drop_near_duplicates
from clickloom.llm.quality import drop_low_quality
from clickloom.llm.queries import TRAINING_MIX, read_corpus_table
from clickloom.llm.shards import write_training_shards
from clickloom.workspace import new_scratch_path, resolve_output_path, scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a base rule or are outliers for their language and source."""
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group (80% five-word shingle overlap)."""
    return drop_near_duplicates(docs, min_percent=80, shingle_words=5)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap with an item in the benchmark table under ``sf_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, emitting one row per document and epoch."""
    return mix_documents(docs, TRAINING_MIX)


def write_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token shards to a new directory on shared storage and return their sequence index."""
    return write_training_shards(
        docs, resolve_output_path(spark, None, "training_shards")
    )


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix_sources),
    ("token_shards", write_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the shard index."""
    docs = read_corpus_table(spark, sf_dir)
    staging_dir = new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        with scratch_scope():
            result = stage(spark, docs, sf_dir)
            result.write.parquet(f"{staging_dir}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{staging_dir}/{name}")
    return docs
