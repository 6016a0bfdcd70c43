"""Upsert of the order change feed into the current order state."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

STATE_COLS = ["order_id", "sto_co", "branch", "wok", "region", "order_type", "service_id",
              "product_commercial_name", "io_ts", "re_ts", "ps_ts", "order_status", "process_state",
              "last_update"]


def winning_changes(changes: DataFrame, keep_id: bool = False) -> DataFrame:
    """Per order, the change with the latest last_update, ties broken by the highest change_id.

    Redelivered changes are exact copies; arrival order (extract_ts) plays no part.
    """
    w = Window.partitionBy("order_id").orderBy(F.col("last_update").desc_nulls_last(),
                                               F.col("change_id").desc())
    cols = [*STATE_COLS, "change_id"] if keep_id else STATE_COLS
    return changes.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).select(*cols)


def merge_changes(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply changes to a state with one row per order (STATE_COLS, `source`, `change_id`).

    `change_id` is the change a state row came from (NULL for a snapshot row).
    A change wins over a snapshot row whose last_update is NULL or not later
    than its own, and over a change-derived row when it is later by
    (last_update, change_id) or is that same change. So applying the same
    changes twice, or in any order or batching, gives the same rows.
    """
    win = winning_changes(changes, keep_id=True).select(
        *[F.col(c).alias(f"_c_{c}") for c in [*STATE_COLS, "change_id"]])
    joined = state.join(win, state.order_id == win._c_order_id, "full")
    s_upd, c_upd = F.col("last_update"), F.col("_c_last_update")
    over_snapshot = F.col("change_id").isNull() & (s_upd.isNull() | (c_upd >= s_upd))
    over_change = F.col("change_id").isNotNull() & (
        (c_upd > s_upd) | ((c_upd == s_upd) & (F.col("_c_change_id") >= F.col("change_id"))))
    take_change = F.col("_c_order_id").isNotNull() & (F.col("order_id").isNull() | over_snapshot | over_change)
    out = [F.when(take_change, F.col(f"_c_{c}")).otherwise(F.col(c)).alias(c) for c in STATE_COLS]
    out.append(F.when(take_change, F.lit("change")).otherwise(F.col("source")).alias("source"))
    out.append(F.when(take_change, F.col("_c_change_id")).otherwise(F.col("change_id")).alias("change_id"))
    return joined.select(*out)


def snapshot_state(orders: DataFrame) -> DataFrame:
    """The order snapshot as a state: one row per order_id (repeated rows are copies)."""
    return (orders.select(*STATE_COLS).dropDuplicates(["order_id"])
            .withColumn("source", F.lit("snapshot")).withColumn("change_id", F.lit(None).cast("long")))


def order_changes_merge(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """Current order state: snapshot rows, replaced by each order's winning change."""
    return merge_changes(snapshot_state(orders), changes).drop("change_id")
