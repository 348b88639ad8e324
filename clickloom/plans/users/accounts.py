"""Detect accounts linked by shared sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.actions import has_session
from clickloom.operators.ad_clicks import with_blacklist_flag
from clickloom.operators.components import connected_components
from clickloom.operators.joins import salted_join
from clickloom.operators.ordered import salt, with_group_aggregate
from clickloom.sources.schemas import ACTIONS, BLACKLIST
from clickloom.sources.tables import read_table
from clickloom.workspace import materialize


def linked_account_groups(spark: SparkSession, source: str) -> DataFrame:
    """Group accounts transitively linked by shared sessions, to find those related to banned users.

    Linking each user to the session's minimum user id connects them without generating all pairs.
    """
    actions = read_table(spark, source, ACTIONS).filter(has_session())
    session_users = materialize(actions.select("session_id", "user_id").distinct())
    shared_sessions = materialize(
        session_users.groupBy("session_id")
        .agg(F.min("user_id").alias("lowest"), F.count("*").alias("users"))
        .filter(F.col("users") > 1)
    )
    edges = salted_join(session_users, shared_sessions, ["session_id"])
    members = connected_components(edges, "user_id", "lowest").toDF(
        "user_id", "group_id"
    )
    return with_group_aggregate(
        with_blacklist_flag(members, read_table(spark, source, BLACKLIST)),
        ["group_id"],
        salt("user_id"),
        group_size=(F.sum, F.lit(1)),
        listed_count=(F.sum, F.col("listed").cast("long")),
    ).select("user_id", "group_id", "group_size", "listed", "listed_count")
