"""The history of order states: every state an order has had, and the time it held.

States are kept as they come, one per order and `last_update`. When each one ended follows from the next
one on reading, so a change that arrives late falls into place without rewriting its neighbours.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from funnelkit.operators.merge import STATE_COLS
from funnelkit.sources.tables import ORDER_DETAIL

#: A state's columns, the change it came from (NULL: the order table) and when it was loaded.
STORED_STATES = StructType([*[f for f in ORDER_DETAIL if f.name in STATE_COLS], StructField("change_id", LongType()), ORDER_DETAIL["load_ts"]])


def order_states(orders: DataFrame, changes: DataFrame) -> DataFrame:
    """All rows of the order table and the change feed as states."""
    current = orders.select(*STATE_COLS, F.lit(None).cast("long").alias("change_id"), "load_ts")
    return current.unionByName(changes.select(*STATE_COLS, "change_id", F.col("extract_ts").alias("load_ts"))).select(STORED_STATES.names)


def distinct_states(states: DataFrame) -> DataFrame:
    """One state per order and `last_update`: the change with the highest id, else the order row loaded last."""
    newest = [F.col("last_update").asc_nulls_first(), F.col("change_id").desc_nulls_last(), F.col("load_ts").desc_nulls_last()]
    order = Window.partitionBy("order_id").orderBy(*newest)
    # struct comparison, as a missing last_update equals another missing one
    before = F.lag(F.struct("last_update")).over(order)
    first = before.isNull() | ~before.eqNullSafe(F.struct("last_update"))
    return states.withColumn("_first", first).where("_first").select(STORED_STATES.names)


def new_states(stored: DataFrame, arrived: DataFrame) -> DataFrame:
    """What the arrived states add to the stored ones. The same state loaded again adds nothing, nor does one that lost a tie."""
    state = F.struct(*[c for c in STORED_STATES.names if c != "load_ts"])
    known = stored.select(F.col("order_id").alias("_id"), state.alias("_known"))
    return distinct_states(stored.unionByName(arrived)).join(known, (F.col("order_id") == F.col("_id")) & state.eqNullSafe(F.col("_known")), "left_anti")


def with_periods(states: DataFrame) -> DataFrame:
    """Distinct states with the time each held: from `valid_from` (NULL: since ever) until before `valid_to` (NULL: still)."""
    following = Window.partitionBy("order_id").orderBy(F.col("last_update").asc_nulls_first())
    rest = [c for c in STATE_COLS if c not in ("order_id", "last_update")]
    # a next state always has a time, as at most one lacks it and that comes first
    return states.withColumn("valid_to", F.lead("last_update").over(following)).select(
        "order_id", F.col("last_update").alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"),
        F.when(F.col("change_id").isNull(), "snapshot").otherwise("change").alias("source"), *rest)


def states_at(history: DataFrame, moment: Column) -> DataFrame:
    """The orders as they stood at a moment, at most one row each, for reports of what was known then."""
    return history.where((F.col("valid_from").isNull() | (F.col("valid_from") <= moment)) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))
