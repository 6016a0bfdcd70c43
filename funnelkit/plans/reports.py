"""Area and branch reports for one day, many days, or every region at once.

Shape of every report: scope the order table (filter pushed to the scan),
count per site group in one aggregate, add idle dimension sites as zero rows,
pair with the territory dimension and the day's targets (both small, fixed-size
tables that Spark broadcasts after checking their size), roll up, number rows.
All history is read on purpose: a site whose orders are all older still forms
a group with zero counts and brings its target.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.functions.clock import ReportClock, as_date, day_type, period_key
from funnelkit.functions.numbers import attainment
from funnelkit.operators.funnel import (
    daily_counts, dimension_sites, milestone_counts, milestone_events, scope_filter,
    site_counts_zero_filled, zero_fill_from_counts, zero_rows,
)
from funnelkit.operators.levels import LEVEL_AREA, LEVEL_BRANCH, both_levels, level_report, region_total, target_gate
from funnelkit.plans.board import scorecard
from funnelkit.sources.storage import shared_dir
from funnelkit.spec import COUNT_COLS, DEFAULT_REGION_ALIASES, DEFAULT_SPEC, GROUP_KEYS, MILESTONES, TARGET_COLS, ReportSpec


def _day_report(orders, dim, targets, day, spec: ReportSpec, level: str) -> DataFrame:
    day = as_date(day)
    clock = ReportClock.for_day(day, spec)
    rows = site_counts_zero_filled(orders, dim, day, spec)
    return level_report(rows, dim, targets, level, F.lit(clock.period), F.lit(clock.day_type))


def day_levels(orders: DataFrame, dim: DataFrame, targets: DataFrame, day,
               spec: ReportSpec = DEFAULT_SPEC, counts: DataFrame | None = None) -> DataFrame:
    """Area and branch rows of one day (level, name, branch, row_no, measures), before the gate.

    `counts` may pass the day's counts of all site groups, so that the orders are not read.
    """
    day = as_date(day)
    clock = ReportClock.for_day(day, spec)
    rows = (site_counts_zero_filled(orders, dim, day, spec) if counts is None
            else zero_fill_from_counts(counts, dimension_sites(dim, spec.dimension_region)))
    return both_levels(rows, dim, targets, F.lit(clock.period), F.lit(clock.day_type))


def split_levels(levels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(area report, branch report) views of day_levels rows, in the reports' own columns."""
    tail = [*COUNT_COLS, "target_io", "target_re", "target_ps", "pct_io", "pct_re", "pct_ps"]
    area = levels.where(F.col("level") == "area").select("row_no", "branch", F.col("name").alias("wok"), *tail)
    branch = levels.where(F.col("level") == "branch").select("row_no", "branch", *tail)
    return area, branch


def area_report(orders: DataFrame, dim: DataFrame, targets: DataFrame, day,
                spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Per area: the day's counts by class, summed site targets and attainment, before the gate."""
    return _day_report(orders, dim, targets, day, spec, LEVEL_AREA)


def branch_report(orders: DataFrame, dim: DataFrame, targets: DataFrame, day,
                  spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Per branch of the site rows, rolled up from site level, before the gate."""
    return _day_report(orders, dim, targets, day, spec, LEVEL_BRANCH)


def null_safe_left_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Left join on keys where NULL equals NULL (NULL keys form groups of their own)."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, "left").drop(*[f"_r_{k}" for k in keys])


def split_roster(counted: DataFrame, keys: list[str]):
    """(roster, daily) from the combined aggregate: presence rows carry a NULL report_date."""
    roster = counted.where(F.col("report_date").isNull()).select(*keys)
    daily = counted.where(F.col("report_date").isNotNull())
    return roster, daily


def roster_and_daily_aggregate(orders: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """The combined aggregate behind multi-day reports: one scan and one shuffle of the orders.

    Each scope row contributes a presence record (report_date NULL), which
    yields the roster of every site group in history, and one record per
    reached milestone, which yields the sparse per-day counts.
    """
    scope = scope_filter(orders, spec.scope_regions, spec.order_type)
    return daily_counts(milestone_events(scope, GROUP_KEYS, presence=True), spec.alt_patterns, GROUP_KEYS)


def days_between(first, last) -> F.Column:
    return F.explode(F.sequence(F.lit(as_date(first)), F.lit(as_date(last))))


def site_rows_by_day(roster: DataFrame, daily: DataFrame, region_sites: DataFrame, first, last,
                     part_cols: list[str] | None = None) -> DataFrame:
    """Zero-filled site rows for every day in [first, last].

    Every group of the roster plus every idle site gets one row per day,
    generated from those small tables (no join with a day table); the sparse
    day counts are then joined in.
    """
    part_cols = list(part_cols or [])
    keys = [*part_cols, *GROUP_KEYS]
    groups_by_day = roster.select(*keys, days_between(first, last).alias("report_date"))
    active = null_safe_left_join(groups_by_day, daily, ["report_date", *keys])
    active = active.select("report_date", *keys, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                                   for c in COUNT_COLS])
    active_sites = roster.select(*part_cols, F.col("sto_co").alias("sto")).where(F.col("sto").isNotNull())
    idle = region_sites.join(active_sites, [*part_cols, "sto"], "left_anti")
    idle_rows = zero_rows(idle.select(*part_cols, "branch", "wok", "sto")).select(
        *part_cols, *GROUP_KEYS, *COUNT_COLS)
    idle_by_day = idle_rows.select("*", days_between(first, last).alias("report_date"))
    return active.unionByName(idle_by_day)


def level_reports_by_day(roster: DataFrame, daily: DataFrame, dim: DataFrame, targets: DataFrame,
                         region_sites: DataFrame, first, last, level: str,
                         part_cols: list[str] | None = None) -> DataFrame:
    """Area or branch reports for every day in [first, last] in one job.

    Each day pairs with the targets of its own month and day type.
    """
    part_cols = list(part_cols or [])
    rows = site_rows_by_day(roster, daily, region_sites, first, last, part_cols)
    return level_report(rows, dim, targets, level, period_key(F.col("report_date")),
                        day_type(F.col("report_date")), ["report_date", *part_cols])


def attainment_history(orders: DataFrame, dim: DataFrame, targets: DataFrame, first, last,
                       spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Gated area and branch rows for every day in [first, last]: attainment over time.

    One scan and one shuffle of the orders for the whole range; both levels
    come from one grouping-sets aggregate per (day, level value).
    """
    return target_gate(levels_by_day(orders, dim, targets, first, last, spec))


def levels_by_day(orders: DataFrame, dim: DataFrame, targets: DataFrame, first, last,
                  spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Area and branch rows for every day in [first, last], before the gate.

    The orders are read once: their counts per site group and day are cut off by a checkpoint, as
    both the roster of site groups and the daily counts come from them.
    """
    shared_dir(orders.sparkSession)
    roster, daily = split_roster(roster_and_daily_aggregate(orders, spec).checkpoint(), GROUP_KEYS)
    return levels_from_counts(roster, daily, dim, targets, first, last, spec)


def levels_from_counts(roster: DataFrame, daily: DataFrame, dim: DataFrame, targets: DataFrame, first, last,
                       spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Area and branch rows for every day in [first, last] from daily counts and the roster of site groups."""
    daily = daily.where(F.col("report_date").between(F.lit(as_date(first)), F.lit(as_date(last))))
    rows = site_rows_by_day(roster, daily, dimension_sites(dim, spec.dimension_region), first, last)
    return both_levels(rows, dim, targets, period_key(F.col("report_date")), day_type(F.col("report_date")),
                       ["report_date"])


def scorecard_history(gated: DataFrame, first, last, label: str) -> DataFrame:
    """Each day's display scorecard from gated rows of many days; a day without any rows has its total row."""
    zeros = [F.lit(0).cast("long").alias(c) for c in COUNT_COLS] + [F.lit(0.0).alias(c) for c in TARGET_COLS]
    days = gated.sparkSession.range(1).select(days_between(first, last).alias("report_date"), *zeros)
    branches = gated.where(F.col("level") == "branch").select(days.columns)
    total = region_total(branches.unionByName(days), ["report_date"])
    return scorecard(gated, total, label, ["report_date"])


def month_to_date(levels: DataFrame) -> DataFrame:
    """Attainment of the day and of the month so far, per level, milestone and choice of products.

    `levels` holds whole months of ungated day rows. needed_per_day is the daily rate that still
    reaches the month's target; the month's last day has none.
    """
    measures = F.array(*[F.struct(F.lit(m).alias("milestone"), F.lit(kind).alias("numerator"), F.col(column).alias("day_actual"),
                                  F.coalesce(F.col(f"target_{m}"), F.lit(0.0)).alias("day_target"))
                         for m in MILESTONES for kind, column in (("core", f"{m}_core"), ("all", m))])
    rows = levels.select("report_date", "level", "name", F.inline(measures))
    month = Window.partitionBy("level", "name", "milestone", "numerator", F.trunc("report_date", "month"))
    so_far = month.orderBy("report_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = rows.select("*", F.sum("day_actual").over(so_far).alias("mtd_actual"), F.sum("day_target").over(so_far).alias("mtd_target"),
                         F.sum("day_target").over(month).alias("month_target"))
    left = F.datediff(F.last_day("report_date"), F.col("report_date"))
    return summed.select(
        "report_date", "level", "name", "milestone", "numerator", "day_actual", "day_target",
        attainment("day_actual", "day_target").alias("day_pct"), "mtd_actual", "mtd_target",
        attainment("mtd_actual", "mtd_target").alias("mtd_pct"), "month_target",
        F.when(left > 0, F.greatest(F.col("month_target") - F.col("mtd_actual"), F.lit(0.0)) / left).alias("needed_per_day"))


def standings(gated: DataFrame) -> DataFrame:
    """Every day's places of branches and areas per milestone, by attainment on core or on all products.

    Equal attainment on IO is ordered by that on PS, and then by report order. `moved` is how many places a
    name gained since the day before, NULL on the first day of `gated`.
    """
    pct = lambda m, suffix: attainment(F.col(f"{m}{suffix}"), F.col(f"target_{m}"))
    measures = F.array(*[
        F.struct(F.lit(m).alias("milestone"), F.lit(kind).alias("numerator"), F.col(f"target_{m}").alias("target"), F.col(f"{m}{suffix}").alias("actual"),
                 pct(m, suffix).alias("pct"), (pct("ps", suffix) if m == "io" else F.lit(0.0)).alias("tie"))
        for m in MILESTONES for kind, suffix in (("core", "_core"), ("all", ""))])
    board = ["level", "milestone", "numerator"]
    place = Window.partitionBy("report_date", *board).orderBy(F.desc("pct"), F.desc("tie"), "row_no")
    before = F.lag("position").over(Window.partitionBy("name", *board).orderBy("report_date"))
    return (gated.select("report_date", "level", "name", "row_no", F.inline(measures)).withColumn("position", F.row_number().over(place))
            .select("report_date", "level", "name", "milestone", "numerator", "target", "actual", "pct", "position", (before - F.col("position")).alias("moved")))


def report_backfill(orders: DataFrame, dim: DataFrame, targets: DataFrame, first, last,
                    spec: ReportSpec = DEFAULT_SPEC, aggregate: DataFrame | None = None) -> DataFrame:
    """The area report of every day in [first, last], each with its own period and day type.

    `aggregate` may pass a stored roster_and_daily_aggregate so several ranges
    reuse one scan of the orders.
    """
    counted = aggregate if aggregate is not None else roster_and_daily_aggregate(orders, spec)
    roster, daily = split_roster(counted, GROUP_KEYS)
    daily = daily.where(F.col("report_date").between(F.lit(as_date(first)), F.lit(as_date(last))))
    sites = dimension_sites(dim, spec.dimension_region)
    return level_reports_by_day(roster, daily, dim, targets, sites, first, last, LEVEL_AREA)


def region_spellings(dim: DataFrame, aliases: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """(spelling, report_region): every dimension region matches itself, plus its aliases."""
    aliases = DEFAULT_REGION_ALIASES if aliases is None else aliases
    regions = dim.where(F.col("regional").isNotNull()).select(
        F.col("regional").alias("report_region")).distinct()
    own = regions.select(F.col("report_region").alias("spelling"), "report_region")
    if not any(aliases.values()):
        return own
    alias_of = F.create_map(*[x for region, names in aliases.items()
                              for x in (F.lit(region), F.array(*[F.lit(n) for n in names]))])
    extra = regions.select(
        F.explode(F.coalesce(alias_of[F.col("report_region")], F.array().cast("array<string>")))
        .alias("spelling"), "report_region")
    return own.unionByName(extra).distinct()


def multi_region_area_reports(orders: DataFrame, dim: DataFrame, targets: DataFrame, day,
                              aliases: dict[str, tuple[str, ...]] | None = None,
                              spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """The area report for every dimension region in one job.

    Order rows are tagged with their report region by a join with the small
    spelling table, so the order table is scanned and aggregated once for all
    regions.
    """
    day = as_date(day)
    clock = ReportClock.for_day(day, spec)
    spellings = region_spellings(dim, aliases)
    typed = orders.where(F.col("order_type") == spec.order_type)
    tagged = typed.join(spellings, typed.region == spellings.spelling, "inner").withColumnRenamed(
        "report_region", "region_key").drop("spelling")
    counts = milestone_counts(tagged, day, spec.alt_patterns, ["region_key", *GROUP_KEYS])
    sites = dim.where(F.col("regional").isNotNull()).select(
        F.col("regional").alias("region_key"), "branch", "wok", "sto").distinct()
    rows = zero_fill_from_counts(counts, sites, ["region_key"])
    report = level_report(rows, dim, targets, LEVEL_AREA, F.lit(clock.period), F.lit(clock.day_type),
                          ["region_key"])
    return report.withColumnRenamed("region_key", "region")


def latest_event_day(orders: DataFrame) -> dt.date:
    """The latest event_date of the order table: the default report day."""
    value = orders.agg(F.max("event_date")).first()[0]
    if value is None:
        raise ValueError("the order table has no event_date; pass the report day explicitly")
    return value


def event_date_range(orders: DataFrame) -> tuple[dt.date, dt.date]:
    row = orders.agg(F.min("event_date"), F.max("event_date")).first()
    if row[0] is None:
        raise ValueError("the order table has no event_date; pass the range explicitly")
    return row[0], row[1]
