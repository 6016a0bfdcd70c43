"""Orders with their keys in one spelling, and what merged changes do to reported days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.operators.funnel import scope_filter
from funnelkit.spec import MILESTONE_TS


def one_spelling(key: str) -> Column:
    """Key text in upper case, with single spaces inside and none around; no-break spaces count as spaces."""
    return F.upper(F.btrim(F.regexp_replace(key, r"(?U)\s+", " ")))


def conformed_orders(orders: DataFrame, dim: DataFrame, spec) -> DataFrame:
    """One row per order with conformed keys; branch and area come from the dimension where it names exactly one pair."""
    pairs = dim.select(one_spelling("sto").alias("site"), F.struct(one_spelling("branch").alias("branch"), one_spelling("wok").alias("wok")).alias("pair"))
    places = (pairs.where("site IS NOT NULL AND pair.branch IS NOT NULL AND pair.wok IS NOT NULL")
              .groupBy("site").agg(F.min("pair").alias("pair"), F.max("pair").alias("other")).where("pair = other").drop("other"))
    rows = orders.dropDuplicates(["order_id"]).select(
        "order_id", one_spelling("sto_co").alias("site"), *[one_spelling(c).alias(c) for c in ("branch", "wok", "region", "order_type")],
        "product_commercial_name", "io_ts", "re_ts", "ps_ts")
    placed = F.col("pair").isNotNull()
    in_scope = F.col("region").isin(list(spec.scope_regions)) & (F.col("order_type") == spec.order_type)
    return rows.join(places, "site", "left").select(
        "order_id", "site", *[F.when(placed, F.col(f"pair.{c}")).otherwise(F.col(c)).alias(c) for c in ("branch", "wok")],
        "region", "order_type", "product_commercial_name", "io_ts", "re_ts", "ps_ts",
        F.when(placed, "dimension").otherwise("order").alias("parent_source"), F.coalesce(in_scope, F.lit(False)).alias("in_scope"))


def report_restatement(reported: DataFrame, restated: DataFrame, spec) -> DataFrame:
    """Per day, area and milestone, the orders that count only before or only after changes were merged.

    Both states hold one row per order. Areas and days whose orders stay the same are left out.
    """
    def counted(state: DataFrame, before: int) -> DataFrame:
        days = F.array(*[F.struct(F.lit(m).alias("milestone"), F.to_date(ts).alias("report_date")) for m, ts in MILESTONE_TS.items()])
        rows = scope_filter(state, spec.scope_regions, spec.order_type).select("order_id", "wok", F.inline(days))
        return rows.where("report_date IS NOT NULL").withColumns({"before": F.lit(before), "after": F.lit(1 - before)})

    keys = ["report_date", "wok", "milestone"]
    orders = counted(reported, 1).unionByName(counted(restated, 0)).groupBy("order_id", *keys).agg(F.max("before").alias("before"), F.max("after").alias("after"))
    sums = orders.groupBy(*keys).agg(
        F.sum("before").alias("reported"), F.count(F.when(F.col("before") == 0, 1)).alias("added"),
        F.count(F.when(F.col("after") == 0, 1)).alias("removed"), F.sum("after").alias("restated"))
    return sums.where("added > 0 OR removed > 0")
