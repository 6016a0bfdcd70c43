"""Scope, milestone counts per site group, idle sites and zero fill.

The order table is read once per report: the scope filter is pushed to the
scan, then one hash aggregate (partial on the map side, final after a shuffle
on the site-group key) counts every milestone and class together.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.functions.classes import alt_match
from funnelkit.functions.clock import on_day
from funnelkit.spec import COUNT_COLS, GROUP_KEYS, MILESTONE_TS, MILESTONES

SCOPE_COLS = [
    "order_id", "sto_co", "branch", "wok", "region", "order_type",
    "product_commercial_name", "io_ts", "re_ts", "ps_ts",
]


def scope_filter(orders: DataFrame, regions, order_type: str) -> DataFrame:
    """Rows whose region is one of `regions` and whose type is `order_type`, compared exactly."""
    return orders.where(F.col("region").isin(list(regions)) & (F.col("order_type") == order_type))


def day_filter(df: DataFrame, ts: str, day: dt.date) -> DataFrame:
    """Rows whose `ts` falls on `day`; written as a range so Parquet can skip row groups."""
    return df.where(on_day(ts, day))


def class_count_aggs(hit: dict[str, Column], patterns) -> list[Column]:
    """The nine conditional counts, given each milestone's hit predicate."""
    alt = alt_match(F.col("product_commercial_name"), patterns)
    out = [F.count(F.when(hit[m], 1)).alias(m) for m in MILESTONES]
    out += [F.count(F.when(hit[m] & ~alt, 1)).alias(f"{m}_core") for m in MILESTONES]
    out += [F.count(F.when(hit[m] & alt, 1)).alias(f"{m}_alt") for m in MILESTONES]
    return out


def milestone_counts(scope: DataFrame, day: dt.date, patterns, keys=GROUP_KEYS) -> DataFrame:
    """Per group of scope rows (all dates), the rows reaching each milestone on `day`.

    Groups with no activity on `day` keep a row of zeros. Milestones are counted
    independently, by row; a NULL product counts in the total only.
    """
    d = F.lit(day)
    hit = {m: F.to_date(F.col(MILESTONE_TS[m])) == d for m in MILESTONES}
    return scope.groupBy(*keys).agg(*class_count_aggs(hit, patterns)).select(*keys, *COUNT_COLS)


def milestone_events(scope: DataFrame, keys=GROUP_KEYS, presence: bool = False) -> DataFrame:
    """One row per (order row, reached milestone): its day and product, for day-by-day counts.

    With `presence`, every order row also gives one row without milestone and day.
    """
    nothing = F.struct(F.lit(None).cast("string").alias("milestone"), F.lit(None).cast("timestamp_ntz").alias("ts"))
    ts_pairs = F.array(*[nothing] * presence, *[
        F.struct(F.lit(m).alias("milestone"), F.col(MILESTONE_TS[m]).alias("ts"))
        for m in MILESTONES
    ])
    return (
        scope.select(*keys, "product_commercial_name", F.explode(ts_pairs).alias("e"))
        .where(F.col("e.ts").isNotNull() | F.col("e.milestone").isNull())
        .select(*keys, "product_commercial_name", F.col("e.milestone").alias("milestone"),
                F.to_date(F.col("e.ts")).alias("report_date"), F.col("e.ts").alias("ts"))
    )


def daily_counts(events: DataFrame, patterns, keys=GROUP_KEYS) -> DataFrame:
    """Nine counts per (report_date, group) from milestone rows; only non-empty combinations."""
    hit = {m: F.col("milestone") == m for m in MILESTONES}
    return (events.groupBy("report_date", *keys).agg(*class_count_aggs(hit, patterns))
            .select("report_date", *keys, *COUNT_COLS))


def dimension_sites(dim: DataFrame, region: str) -> DataFrame:
    """Distinct (branch, wok, sto) of one dimension region; NULLs compare equal."""
    return dim.where(F.col("regional") == region).select("branch", "wok", "sto").distinct()


def idle_sites(dim: DataFrame, groups: DataFrame, region: str) -> DataFrame:
    """Dimension sites of `region` whose sto is no group's sto_co (exact); a NULL sto is idle."""
    active = groups.select(F.col("sto_co").alias("sto")).where(F.col("sto").isNotNull()).distinct()
    return dimension_sites(dim, region).join(active, "sto", "left_anti").select("branch", "wok", "sto")


def zero_rows(sites: DataFrame) -> DataFrame:
    """Site rows of zeros for dimension sites, keyed like order groups."""
    zero = F.lit(0).cast("long")
    extra = [c for c in sites.columns if c not in ("branch", "wok", "sto")]
    return sites.select(*extra, "branch", "wok", F.col("sto").alias("sto_co"),
                        *[zero.alias(c) for c in COUNT_COLS])


def zero_fill(counts: DataFrame, idle: DataFrame) -> DataFrame:
    """Group counts plus one zero row per idle site, so idle sites' targets still count."""
    return counts.unionByName(zero_rows(idle))


def zero_fill_from_counts(counts: DataFrame, sites: DataFrame, part_cols: list[str] | None = None) -> DataFrame:
    """Group counts plus zero rows for the sites no group's sto_co names, without rescanning orders.

    Group rows and dimension sites are stacked and a window over
    (part, sto_co) marks sites that some group already covers. It runs on
    aggregated rows (one per group or site), so the order table is read once
    and a hot site is still a single row here.
    """
    part_cols = list(part_cols or [])
    groups = counts.select(*part_cols, *GROUP_KEYS, *COUNT_COLS, F.lit(True).alias("_is_group"))
    dim_rows = zero_rows(sites).select(*part_cols, *GROUP_KEYS, *COUNT_COLS, F.lit(False).alias("_is_group"))
    w = Window.partitionBy(*part_cols, "sto_co")
    covered = F.max(F.when(F.col("_is_group") & F.col("sto_co").isNotNull(), F.lit(1))).over(w)
    stacked = groups.unionByName(dim_rows).withColumn("_covered", covered)
    return stacked.where(F.col("_is_group") | F.col("_covered").isNull()).drop("_is_group", "_covered")


def site_counts_zero_filled(orders: DataFrame, dim: DataFrame, day: dt.date, spec) -> DataFrame:
    """Scope, count per site group for `day`, then add the region's idle sites as zero rows."""
    scope = scope_filter(orders, spec.scope_regions, spec.order_type)
    counts = milestone_counts(scope, day, spec.alt_patterns)
    return zero_fill_from_counts(counts, dimension_sites(dim, spec.dimension_region))
