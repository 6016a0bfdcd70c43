"""Approximate distinct counts and quantiles with bounded error.

Both run as ordinary hash aggregates: sketches are merged map side, so a hot
branch is summarised on every executor before one small row per group is
shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.operators.funnel import scope_filter

# HyperLogLog++ relative standard deviation: 1% keeps estimates well inside a 5% error bound.
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def approx_distinct_services(orders: DataFrame, spec, exact: bool = True) -> DataFrame:
    """Distinct services with an IO order per (IO day, branch) of scope rows.

    `exact` (the default) counts exactly with Spark's two-phase distinct
    aggregation: rows are first reduced to distinct (day, branch, service)
    keys, shuffled by all three, so even a branch holding a third of the rows
    spreads over many tasks. A HyperLogLog sketch (`exact=False`) shuffles less
    but cannot promise a 5% bound on small groups: a single register collision
    already turns 9 services into 8.
    """
    scope = scope_filter(orders, spec.scope_regions, spec.order_type).where(F.col("io_ts").isNotNull())
    count = F.count_distinct("service_id") if exact else F.approx_count_distinct("service_id", DISTINCT_RSD)
    return scope.groupBy(F.to_date("io_ts").alias("report_date"), "branch").agg(
        count.cast("double").alias("services"))


def lead_hours(start: str, end: str):
    """Hours from `start` to `end`, computed on wall time (no time-zone conversion)."""
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / 3.6e9


def approx_lead_time_quantiles(orders: DataFrame, spec) -> DataFrame:
    """Approximate median and 90th percentile of IO-to-PS hours per branch, exact row counts."""
    scope = scope_filter(orders, spec.scope_regions, spec.order_type).where(
        F.col("io_ts").isNotNull() & F.col("ps_ts").isNotNull() & (F.col("ps_ts") >= F.col("io_ts")))
    lead = lead_hours("io_ts", "ps_ts")
    return scope.groupBy("branch").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.percentile_approx(lead, 0.5, QUANTILE_ACCURACY).alias("p50_hours"),
        F.percentile_approx(lead, 0.9, QUANTILE_ACCURACY).alias("p90_hours"))
