"""Order chains: follow order_id_prev links back to each chain's first order.

Pointer jumping: every unresolved order repeatedly replaces its ancestor by
its ancestor's ancestor, doubling the jump each round, so a chain of length L
resolves in about log2(L) joins. Each round's state is checkpointed to the
shared checkpoint folder, which cuts the lineage and lets a lost executor
recompute only the current round. Many orders may share one ancestor (a hot
key); the join's other side has one row per key, so AQE's skew-join split
handles that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.sources.storage import shared_dir


def chain_links(orders: DataFrame) -> DataFrame:
    """(order_id, parent): the previous order when it is itself an order of the table, else NULL."""
    nodes = orders.select("order_id", "order_id_prev").dropDuplicates(["order_id"])
    ids = orders.select(F.col("order_id").alias("_pid")).distinct()
    return nodes.join(ids, nodes.order_id_prev == ids._pid, "left").select(
        "order_id", F.col("_pid").alias("parent"))


def order_chain_roots(orders: DataFrame) -> DataFrame:
    """root_id and depth per order; orders on or leading into a cycle get NULLs.

    Rounds stop once no unresolved order resolves in a round: while a chain
    is still unresolved, some order on it resolves every round, so what is
    left unresolved then lies on or behind a cycle.
    """
    spark = orders.sparkSession
    shared_dir(spark)
    links = chain_links(orders)
    state = links.select(
        "order_id",
        F.coalesce(F.col("parent"), F.col("order_id")).alias("anc"),
        F.when(F.col("parent").isNull(), F.lit(0)).otherwise(F.lit(1)).cast("long").alias("dist"),
        F.col("parent").isNull().alias("done"),
    ).checkpoint()
    pending = state.where(~F.col("done")).count()
    while pending:
        up = state.select(F.col("order_id").alias("_up_id"), F.col("anc").alias("_up_anc"),
                          F.col("dist").alias("_up_dist"), F.col("done").alias("_up_done"))
        todo = state.where(~F.col("done"))
        jumped = todo.join(up, todo.anc == up._up_id, "inner").select(
            "order_id", F.col("_up_anc").alias("anc"), (F.col("dist") + F.col("_up_dist")).alias("dist"),
            F.col("_up_done").alias("done"))
        state = state.where(F.col("done")).unionByName(jumped).checkpoint()
        left = state.where(~F.col("done")).count()
        if left == pending:
            break
        pending = left
    return state.select(
        "order_id",
        F.when(F.col("done"), F.col("anc")).alias("root_id"),
        F.when(F.col("done"), F.col("dist")).cast("int").alias("depth"))
