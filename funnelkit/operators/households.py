"""Households: orders connected through a shared service, phone number, device or order chain.

Orders that share a value are linked to the smallest order id with that value, never to each other,
so a number that a third of all orders share gives one link per order. Links are then rearranged until
each order points straight at the smallest id it can reach.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.sources.storage import shared_dir


def _plain(text: Column) -> Column:
    return F.lower(F.trim(text))


def shared_values(orders: DataFrame) -> DataFrame:
    """(order_id, kind, value) of all that may link orders: service number, digits of the phone number, device serials."""
    value = lambda kind, text: F.struct(F.lit(kind).alias("kind"), text.alias("value"))
    devices = F.transform(F.split("list_sn_ont", ","), lambda x: value("device", _plain(x)))
    values = F.array_append(F.array_append(
        F.coalesce(devices, F.array().cast("array<struct<kind:string,value:string>>")),
        value("service", _plain(F.col("service_id")))), value("phone", F.regexp_replace("no_handphone", "[^0-9]", "")))
    return orders.select("order_id", F.inline(values)).where(r"value RLIKE '\\S'").distinct()


def order_links(orders: DataFrame) -> DataFrame:
    """Links (a, b) with a > b between orders of one household; enough to connect them, not all pairs."""
    values = shared_values(orders)
    heads = values.groupBy("kind", "value").agg(F.min("order_id").alias("b"), F.max("order_id").alias("_last")).where("b < _last")
    shared = values.join(heads, ["kind", "value"]).where("order_id > b").select(F.col("order_id").alias("a"), "b")
    chain = orders.select("order_id", F.explode(F.array("order_id_prev", "order_id_next")).alias("other")).where("other <> order_id")
    known = chain.join(orders.select(F.col("order_id").alias("other")), "other", "left_semi")
    return shared.unionByName(known.select(F.greatest("order_id", "other").alias("a"), F.least("order_id", "other").alias("b"))).distinct()


def connected(links: DataFrame) -> DataFrame:
    """(id, root) of every id that has a smaller one within reach over the links (a > b); root is the smallest.

    Two steps alternate. First each id hands its larger neighbours to the smallest id it knows, then its
    smaller ones. Neither adds links, and long chains shrink in a logarithmic number of rounds.
    """
    links = links.checkpoint()
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("_least")).select("a", F.least("a", "_least").alias("root"))
        handed = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        least = handed.groupBy("a").agg(F.min("b").alias("root"))
        lower = handed.join(least, "a").where("b > root").select(F.col("b").alias("a"), F.col("root").alias("b"))
        links = lower.unionByName(least.select("a", F.col("root").alias("b"))).distinct().checkpoint()
        higher = links.select(F.col("a").alias("b"))
        if links.join(higher, "b", "left_semi").isEmpty() and links.groupBy("a").count().where("count > 1").isEmpty():
            return links.select(F.col("a").alias("id"), F.col("b").alias("root"))


def household_links(orders: DataFrame) -> DataFrame:
    """Every order's household (its smallest order id), the household's size, and the order's place in it by entry time.

    Repeated rows of an order count once. Orders without entry time come last. Places are counted within
    slices of the sorted orders and continued over slices, so one huge household is spread over many tasks.
    """
    shared_dir(orders.sparkSession)
    rows = orders.select("order_id", "service_id", "no_handphone", "list_sn_ont", "order_id_prev", "order_id_next", "io_ts").dropDuplicates(["order_id"])
    roots = connected(order_links(rows)).withColumnRenamed("id", "order_id")
    placed = rows.select("order_id", "io_ts").join(roots, "order_id", "left").select(
        "order_id", "io_ts", F.coalesce("root", "order_id").alias("household_id"))
    order = [F.col("io_ts").asc_nulls_last(), F.col("order_id").asc()]
    # range borders come from sampling, which differs between executions; the checkpoint fixes them
    sliced = placed.repartitionByRange("household_id", *order).withColumn("_slice", F.spark_partition_id()).checkpoint()
    household = Window.partitionBy("household_id")
    so_far = household.orderBy("_slice").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    slices = sliced.groupBy("household_id", "_slice").agg(F.count("*").alias("_n")).select(
        "household_id", "_slice", (F.sum("_n").over(so_far) - F.col("_n")).alias("_before"), F.sum("_n").over(household).alias("household_orders"))
    place = F.row_number().over(Window.partitionBy("household_id", "_slice").orderBy(*order))
    return sliced.withColumn("_place", place).join(slices, ["household_id", "_slice"]).select(
        "order_id", "household_id", "household_orders", (F.col("_before") + F.col("_place")).alias("order_no"))
