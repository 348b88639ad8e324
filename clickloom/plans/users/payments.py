"""Order and payment reconciliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickloom.functions.times import DAY, slot, from_epoch_seconds
from clickloom.operators.actions import get_basket_events
from clickloom.operators.ordered import with_running_aggregate
from clickloom.sources.schemas import ACTIONS
from clickloom.sources.tables import read_table, overwrite_table
from clickloom.workspace import materialize, resolve_output_path

_MATCH_KEYS = ["user_id", "basket"]
_SORT_COLUMNS = ["second", "is_payment"]


def match_payments_fifo(events: DataFrame) -> DataFrame:
    """Match each payment to the oldest open order with the same user and basket.

    Returns ``ordered`` and ``paid`` in epoch seconds; one of them is null for an unmatched event.

    FIFO matching needs no iteration. A payment is unmatched exactly when the running surplus of
    payments over orders reaches a new positive maximum; the n-th matched one settles the n-th order.
    """
    payment_flag = F.col("is_payment").cast("long")
    running_counts = with_running_aggregate(
        events,
        _MATCH_KEYS,
        _SORT_COLUMNS,
        slot("second", DAY),
        orders=(F.sum, 1 - payment_flag),
        payments=(F.sum, payment_flag),
    ).fillna(0, ["orders", "payments"])
    running_counts = running_counts.withColumns(
        {
            "orders": F.col("orders") + 1 - payment_flag,
            "payments": F.col("payments") + payment_flag,
        }
    )
    surplus = F.col("payments") - F.col("orders")
    queue_state = with_running_aggregate(
        running_counts,
        _MATCH_KEYS,
        _SORT_COLUMNS,
        slot("second", DAY),
        high=(F.max, surplus),
    )
    prior_unmatched_count = F.greatest("high", F.lit(0))
    # An unmatched payment gets a unique negative index so it isn't grouped with another event.
    match_index = (
        F.when(~F.col("is_payment"), F.col("orders"))
        .when(surplus > prior_unmatched_count, -surplus)
        .otherwise(F.col("payments") - prior_unmatched_count)
    )
    return (
        queue_state.groupBy(*_MATCH_KEYS, match_index.alias("place"))
        .agg(
            F.max(F.when(~F.col("is_payment"), F.col("second"))).alias("ordered"),
            F.max(F.when(F.col("is_payment"), F.col("second"))).alias("paid"),
        )
        .drop("place")
    )


def _get_unmatched_payments(reconciled: DataFrame) -> DataFrame:
    unmatched = reconciled.filter(F.col("ordered").isNull())
    return unmatched.select(*_MATCH_KEYS, from_epoch_seconds("paid").alias("paid_at"))


def order_payment_match(
    spark: SparkSession, source: str, *, destination: str | None = None
) -> DataFrame:
    """Match orders to payments one-to-one and return each order with its time to payment, if paid.

    Unmatched payments are written to ``<destination>/stray_payments``.
    """
    reconciled = materialize(
        match_payments_fifo(get_basket_events(read_table(spark, source, ACTIONS)))
    )
    overwrite_table(
        _get_unmatched_payments(reconciled),
        resolve_output_path(spark, destination, "stray_payments"),
    )
    return reconciled.filter(F.col("ordered").isNotNull()).select(
        *_MATCH_KEYS,
        from_epoch_seconds("ordered").alias("ordered_at"),
        from_epoch_seconds("paid").alias("paid_at"),
        (F.col("paid") - F.col("ordered")).alias("wait_seconds"),
    )


def payments_without_order(spark: SparkSession, source: str) -> DataFrame:
    """Return payments with no open order, which indicate duplicate charges or gaps in the log."""
    return _get_unmatched_payments(
        match_payments_fifo(get_basket_events(read_table(spark, source, ACTIONS)))
    )
