"""Incremental counter merges and daily total backfills from the stored click log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.labels import counter_key
from clickloom.operators.ad_clicks import CITY_KEYS, count_clicks
from clickloom.operators.id_sets import (
    ID_SET_SCHEMA,
    build_id_set,
    with_id_block,
    exclude_ids,
)
from clickloom.plans.ads.log import read_clicks
from clickloom.sources.files import exists
from clickloom.sources.schemas import CLICK_COUNTERS
from clickloom.sources.stores import VersionedTable, keep_latest
from clickloom.sources.tables import read_table, overwrite_partitions
from clickloom.workspace import materialize, resolve_output_path


def ad_counter_merge(
    spark: SparkSession, source: str, *, destination: str | None = None
) -> DataFrame:
    """Merge a backlog of clicks into the per-user click counters.

    The target table is seeded from the source's counters. A separate ledger tracks processed
    records in one bitmap per id block, so replayed or overlapping backlogs count each record once.
    A merge reads only the blocks that contain its record ids.
    ``merge_action`` records the last operation on each counter: ``inserted``, ``updated``, or
    ``unchanged`` if no merge has modified it.
    """
    output_path = resolve_output_path(spark, destination, "ad_counters")
    if exists(spark, f"{output_path}/ledger"):
        raise ValueError(
            f"{output_path} has a ledger of single records. Merge into a new destination."
        )
    # Each ledger version stores one merge's modified id blocks and counter increments.
    ledger = VersionedTable(
        spark,
        f"{output_path}/merges",
        f"kind string, {ID_SET_SCHEMA}, counter_key string, added long",
        keep_latest("kind", "block", "counter_key"),
        partition_by=["kind"],
        index=["block"],
    )
    counters = VersionedTable(
        spark,
        f"{output_path}/counters",
        "counter_key string, click_count long, merge_action string",
        keep_latest("counter_key"),
    )
    initial_counters = read_table(spark, source, CLICK_COUNTERS)
    counters.seed(initial_counters.withColumn("merge_action", F.lit("unchanged")))

    def apply_increments(version: int) -> None:
        increments = ledger.latest_rows().filter(F.col("kind") == "increment")
        current_count = F.col("click_count")
        merged = increments.join(counters.read(), "counter_key", "left").select(
            "counter_key",
            (F.coalesce(current_count, F.lit(0)) + F.col("added")).alias("click_count"),
            F.when(current_count.isNull(), "inserted")
            .otherwise("updated")
            .alias("merge_action"),
        )
        counters.write(version, merged)

    # Recover ledger increments left unapplied by a failure between the two writes below.
    if ledger.latest_version() > counters.latest_version():
        apply_increments(ledger.latest_version())
    clicks = read_clicks(spark, source).select(
        "record_id", counter_key().alias("counter_key")
    )
    backlog = with_id_block(materialize(clicks), "record_id")
    processed_ids = ledger.lookup(
        backlog.select(F.lit("ids").alias("kind"), "block").distinct()
    )
    new_increments = (
        exclude_ids(backlog, processed_ids)
        .groupBy("counter_key")
        .agg(F.count("*").alias("added"))
    )
    updated_ids = build_id_set(backlog, processed_ids).withColumn("kind", F.lit("ids"))
    version = counters.latest_version() + 1
    ledger.write(
        version,
        updated_ids.unionByName(
            new_increments.withColumn("kind", F.lit("increment")), True
        ),
    )
    apply_increments(version)
    return counters.read()


def ad_totals_backfill_local_day(
    spark: SparkSession,
    source: str,
    *,
    zone: str = "Asia/Shanghai",
    destination: str | None = None,
) -> DataFrame:
    """Backfill daily ad totals per area and city from the stored log, by local date in ``zone``.

    Only partitions for days present in the log are overwritten; all others are preserved.
    """
    totals = count_clicks(read_clicks(spark, source, zone), *CITY_KEYS)
    return overwrite_partitions(
        totals, resolve_output_path(spark, destination, "ad_totals"), "day"
    )
