"""Keyword volume and success rates. Matching ignores case and extra spaces, but not accents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.actions import is_click
from clickloom.operators.actions import get_session_actions, searches
from clickloom.operators.joins import with_follow_up
from clickloom.sources.schemas import ACTIONS
from clickloom.sources.tables import read_table


def search_keyword_outcomes(
    spark: SparkSession, source: str, *, within_seconds: int = 60
) -> DataFrame:
    """Count searches per keyword, and those followed by a same-session click ``within_seconds``."""
    actions = get_session_actions(read_table(spark, source, ACTIONS))
    search_counts = (
        searches(actions).groupBy("session_id", "second", "keyword", "user_id").count()
    )
    outcomes = with_follow_up(
        search_counts,
        actions.filter(is_click()),
        ["session_id"],
        "second",
        (1, within_seconds),
        "succeeded",
    )
    return (
        outcomes.groupBy("keyword")
        .agg(
            F.sum("count").alias("search_count"),
            F.count_distinct("user_id").alias("user_count"),
            F.sum(F.when(F.col("succeeded"), F.col("count")).otherwise(0)).alias(
                "success_count"
            ),
        )
        .withColumn("success_rate", F.col("success_count") / F.col("search_count"))
    )


def search_heavy_hitters_approx(
    spark: SparkSession, source: str, *, min_share: float = 0.002
) -> DataFrame:
    """Find keywords with at least ``min_share`` of all searches, without counting every keyword.

    A Misra-Gries summary with 2 / ``min_share`` counters per task selects candidates with no false
    negatives. A second pass counts only those candidates, so the unbounded vocabulary is never
    shuffled and the reported counts are exact.
    """
    keywords = searches(read_table(spark, source, ACTIONS)).select("keyword")
    candidates = keywords.freqItems(["keyword"], min_share / 2).first()[0]
    candidate = F.when(F.col("keyword").isin(candidates), F.col("keyword"))
    counts = keywords.groupBy(candidate.alias("keyword")).agg(
        F.count("*").alias("search_estimate")
    )
    return (
        counts.agg(
            F.collect_list(F.struct("keyword", "search_estimate")).alias("counts"),
            F.sum("search_estimate").alias("total_searches"),
        )
        .select(F.inline("counts"), "total_searches")
        .filter(F.col("keyword").isNotNull())
        .filter(F.col("search_estimate") / F.col("total_searches") >= min_share)
    )
