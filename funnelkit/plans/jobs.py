"""Runnable jobs: each takes (spark, root) where `root` is the folder holding the
tables, reads them with declared schemas and returns the job's result.

Day-based jobs take an explicit report day; without one they report the latest
event_date in the order table (the last complete day of the snapshot).
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelkit.functions.clock import ReportClock, as_date, as_timestamp, ntz_literal
from funnelkit.operators import approx, audits, history, merge
from funnelkit.operators import orders as order_ops
from funnelkit.operators.conform import conformed_orders, report_restatement
from funnelkit.operators.cube import funnel_cube
from funnelkit.operators.funnel import (
    dimension_sites, idle_sites, milestone_counts, scope_filter, site_counts_zero_filled,
)
from funnelkit.operators.households import household_links
from funnelkit.operators.levels import headline_metrics, region_total, target_gate
from funnelkit.operators.lifecycle import fallout_recovery, order_backlog_history, order_cohort_conversion
from funnelkit.operators.states import STORED_STATES, distinct_states, new_states, order_states, with_periods
from funnelkit.operators.target_proposal import target_proposal
from funnelkit.operators.targets import site_target_lookup
from funnelkit.plans import board
from funnelkit.plans.checks import consistency_checks
from funnelkit.plans.kept_counts import KEPT_COUNTS, refresh
from funnelkit.plans.reports import (
    area_report, attainment_history, branch_report, day_levels, event_date_range, latest_event_day, levels_by_day,
    month_to_date, multi_region_area_reports, report_backfill, roster_and_daily_aggregate, scorecard_history, standings,
)
from funnelkit.sources import sinks
from funnelkit.sources.layers import LayeredTable
from funnelkit.sources.parts import PartTable
from funnelkit.sources.storage import job_dir, shared_dir
from funnelkit.sources.tables import ORDER_DETAIL, Tables, check_schema, table_path
from funnelkit.spec import COUNT_COLS, DEFAULT_SPEC, GROUP_KEYS, ReportSpec


def resolve_day(t: Tables, day=None):
    return as_date(day) if day is not None else latest_event_day(t.orders)


def area_report_job(spark: SparkSession, root: str, day=None, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Per area: the day's milestone counts by class, summed site targets and attainment, before the gate."""
    t = Tables(spark, root)
    return area_report(t.orders, t.territory, t.targets, resolve_day(t, day), spec)


def branch_report_job(spark: SparkSession, root: str, day=None, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Per branch (the order rows' own branch): the same measures rolled up from site level, before the gate."""
    t = Tables(spark, root)
    return branch_report(t.orders, t.territory, t.targets, resolve_day(t, day), spec)


def _gated(t: Tables, day, spec: ReportSpec) -> DataFrame:
    return target_gate(day_levels(t.orders, t.territory, t.targets, day, spec))


def gated_levels_job(spark: SparkSession, root: str, day=None, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Area and branch rows of the day with the target gate applied.

    Rows without both a positive IO and a positive PS target show zero targets and attainment.
    """
    t = Tables(spark, root)
    return _gated(t, resolve_day(t, day), spec)


def _total(gated: DataFrame) -> DataFrame:
    return region_total(gated.where(F.col("level") == "branch"))


def region_total_job(spark: SparkSession, root: str, day=None, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Region total of the nine counts and three targets, summed over the gated branch rows."""
    t = Tables(spark, root)
    return _total(_gated(t, resolve_day(t, day), spec))


def headline_metrics_job(spark: SparkSession, root: str, day=None, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Region headline: all-product IO and PS attainment and PS per IO conversion, rounded half up."""
    t = Tables(spark, root)
    return headline_metrics(_total(_gated(t, resolve_day(t, day), spec)))


def scorecard_job(spark: SparkSession, root: str, day=None, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """The day's display scorecard as text: total row, branch rows and area rows with dividers."""
    t = Tables(spark, root)
    gated = _gated(t, resolve_day(t, day), spec)
    return board.scorecard(gated, _total(gated), spec.total_label)


def scorecard_cells_job(spark: SparkSession, root: str, day=None, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """The scorecard as long-form cells with column position, milestone group, status band and row kind."""
    return board.scorecard_cells(scorecard_job(spark, root, day, spec))


def leaderboards_job(spark: SparkSession, root: str, day=None, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Four ranked boards (branches and areas, by IO and by PS attainment) with medals and display lines."""
    t = Tables(spark, root)
    return board.leaderboards(_gated(t, resolve_day(t, day), spec))


def default_as_of(t: Tables, spec: ReportSpec = DEFAULT_SPEC):
    """The closing run of the latest event day."""
    return ReportClock.for_day(latest_event_day(t.orders), spec).as_of


def digest_job(spark: SparkSession, root: str, as_of=None, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """One text digest for a run: title, IO and PS headlines, conversion and the four boards."""
    t = Tables(spark, root)
    clock = ReportClock.at(as_of if as_of is not None else default_as_of(t, spec), spec)
    shared_dir(spark)
    gated = _gated(t, clock.report_date, spec).checkpoint()  # a row for each area and branch, read by boards and headlines
    return board.digest(board.leaderboards(gated), headline_metrics(_total(gated)), clock, spec.total_label)


def report_status_job(spark: SparkSession, root: str, day=None, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Whether the day's run has data: row counts of both reports and 'no_data' when either is empty."""
    t = Tables(spark, root)
    d = resolve_day(t, day)
    return board.report_status(area_report(t.orders, t.territory, t.targets, d, spec),
                               branch_report(t.orders, t.territory, t.targets, d, spec), d)


def multi_region_area_reports_job(spark: SparkSession, root: str, day=None, aliases=None,
                                  spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """The area report for every region of the dimension in one job, each with its own spellings."""
    t = Tables(spark, root)
    return multi_region_area_reports(t.orders, t.territory, t.targets, resolve_day(t, day), aliases, spec)


# ---- scope, counts and lookups ------------------------------------------------------------

def in_scope_orders_job(spark: SparkSession, root: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Order rows in the reporting scope (the region's spellings, new-sales orders), compared exactly."""
    return order_ops.in_scope_orders(Tables(spark, root).orders, spec)


def orders_on_day_job(spark: SparkSession, root: str, day=None, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Scope orders whose IO time falls on the report day: the rows behind the daily export."""
    t = Tables(spark, root)
    return order_ops.orders_on_day(t.orders, resolve_day(t, day), spec).select(
        "order_id", "service_id", "sto_co", "region", "order_type", "io_ts", "last_update")


def product_classes_job(spark: SparkSession, root: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Each distinct product name with its class (alt by name pattern, else core) and row count."""
    return order_ops.product_classes(Tables(spark, root).orders, spec.alt_patterns)


def territory_sites_job(spark: SparkSession, root: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Distinct (branch, wok, sto) of the report region in the territory dimension."""
    return dimension_sites(Tables(spark, root).territory, spec.dimension_region)


def site_milestone_counts_job(spark: SparkSession, root: str, day=None, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Per site group of scope orders, the report day's counts by milestone and product class."""
    t = Tables(spark, root)
    scope = scope_filter(t.orders, spec.scope_regions, spec.order_type)
    return milestone_counts(scope, resolve_day(t, day), spec.alt_patterns)


def site_counts_table_job(spark: SparkSession, root: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Site counts per order partition and day, kept as a table: a run counts only partitions whose files changed."""
    table = PartTable(spark, job_dir(spark, "kept_counts", root, spec=spec), "event_date", KEPT_COUNTS)
    refresh(Tables(spark, root).orders, table, spec)
    return table.read()


def idle_sites_job(spark: SparkSession, root: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Region sites of the dimension with no scope order on any date; their targets still count."""
    t = Tables(spark, root)
    scope = scope_filter(t.orders, spec.scope_regions, spec.order_type)
    return idle_sites(t.territory, scope.select("sto_co"), spec.dimension_region)


def site_counts_zero_filled_job(spark: SparkSession, root: str, day=None, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Site group counts plus a zero row for every idle region site."""
    t = Tables(spark, root)
    return site_counts_zero_filled(t.orders, t.territory, resolve_day(t, day), spec)


def site_target_lookup_job(spark: SparkSession, root: str, day=None, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Daily targets per dimension site for the report day's month and day type, read leniently."""
    t = Tables(spark, root)
    clock = ReportClock.for_day(resolve_day(t, day), spec)
    return site_target_lookup(t.territory, t.targets, clock.period, clock.day_type)


def site_volume_rank_job(spark: SparkSession, root: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Site groups ranked by all-time scope orders; the window runs on one row per group."""
    scope = scope_filter(Tables(spark, root).orders, spec.scope_regions, spec.order_type)
    sizes = scope.groupBy(*GROUP_KEYS).agg(F.count(F.lit(1)).alias("n_orders"))
    return sizes.withColumn("rnk", F.rank().over(Window.partitionBy().orderBy(F.col("n_orders").desc())))


def latest_order_per_service_job(spark: SparkSession, root: str) -> DataFrame:
    """One whole order row per service number: the latest updated one."""
    return order_ops.latest_order_per_service(Tables(spark, root).orders)


def order_duration_hours_job(spark: SparkSession, root: str) -> DataFrame:
    """Order duration text read leniently as hours, once per order."""
    return order_ops.order_duration_hours(Tables(spark, root).orders)


# ---- audits and loads ---------------------------------------------------------------------

def fact_dimension_mismatch_job(spark: SparkSession, root: str) -> DataFrame:
    """Order-table site keys the dimension lacks or places under another branch or area."""
    t = Tables(spark, root)
    return audits.fact_dimension_mismatch(t.orders, t.territory)


def key_variant_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Key values that differ only by case or white space, which exact comparisons split apart."""
    return audits.key_variant_audit(Tables(spark, root).orders)


def target_coverage_gaps_job(spark: SparkSession, root: str, day=None, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Region sites with no target, or several, for the report day's month and day type."""
    t = Tables(spark, root)
    clock = ReportClock.for_day(resolve_day(t, day), spec)
    return audits.target_coverage_gaps(t.territory, t.targets, spec.dimension_region, clock.period, clock.day_type)


def change_tie_audit_job(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose change feed holds different changes with the same last_update."""
    return audits.change_tie_audit(Tables(spark, root).changes)


def milestone_event_reconcile_job(spark: SparkSession, root: str) -> DataFrame:
    """Milestones on which the event stream and the order table disagree."""
    t = Tables(spark, root)
    return audits.milestone_event_reconcile(t.orders, t.milestones)


def _applied_changes(spark: SparkSession, root: str, changes: DataFrame) -> DataFrame:
    """Every order's winning change so far. Those not stored yet are stored first, so changes stay applied when their files leave the feed."""
    from funnelkit.streaming.pipelines import stored_changes
    stored = stored_changes(spark, job_dir(spark, "applied_changes", root))
    new = merge.winning_changes(changes, keep_id=True).join(stored.read().select("change_id"), "change_id", "left_anti").checkpoint()
    if not new.isEmpty():
        stored.add(new, time.time_ns())
    return stored.read()


def order_changes_merge_job(spark: SparkSession, root: str) -> DataFrame:
    """Merge the change feed into the order state: the snapshot under the stored changes, which a run only adds to."""
    t = Tables(spark, root)
    return merge.order_changes_merge(t.orders, _applied_changes(spark, root, t.changes))


def order_state_history_job(spark: SparkSession, root: str) -> DataFrame:
    """Every state each order has had and the time it held. States are stored; a run adds those that are new."""
    t = Tables(spark, root)
    stored = LayeredTable(spark, job_dir(spark, "order_states", root), STORED_STATES, distinct_states)
    new = new_states(stored.read(), order_states(t.orders, t.changes)).checkpoint()
    if not new.isEmpty():
        stored.add(new, time.time_ns())
    return with_periods(stored.read())


def territory_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Load the dimension with conflict flags; conflicting sites also go to a side table."""
    t = Tables(spark, root)
    base = job_dir(spark, "territory_load", root)
    loaded = audits.territory_load(t.territory)
    loaded.write.mode("overwrite").parquet(f"{base}/territory")
    audits.territory_conflicts(t.territory).write.mode("overwrite").parquet(f"{base}/conflicts")
    return spark.read.parquet(f"{base}/territory")


def targets_load_job(spark: SparkSession, root: str) -> DataFrame:
    """Load targets with lenient numbers; rows to review also go to a quarantine table."""
    t = Tables(spark, root)
    base = job_dir(spark, "targets_load", root)
    loaded = audits.targets_load(t.targets)
    loaded.write.mode("overwrite").parquet(f"{base}/targets")
    stored = spark.read.parquet(f"{base}/targets")
    audits.quarantined_targets(stored).write.mode("overwrite").parquet(f"{base}/quarantine")
    return stored


def order_fact_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Load raw order extracts: declared schema checked, repeats dropped, stored by event_date.

    Backward rows (re_ts or ps_ts before io_ts) stay in the table and are also
    listed in a side table. A run commits the whole table anew, so an order that has moved
    to another day leaves no row behind, and a rerun never duplicates.
    """
    path = table_path(root, "order_detail")
    check_schema(spark, path, ORDER_DETAIL)
    raw = spark.read.schema(ORDER_DETAIL).parquet(path)
    rows = raw.dropDuplicates(["order_id"])
    base = job_dir(spark, "order_fact", root)
    folder = sinks.write_snapshot(rows, f"{base}/orders", "orders", "parquet", partition_cols=("event_date",))
    stored = spark.read.schema(ORDER_DETAIL).parquet(folder)
    backward = stored.where((F.col("re_ts") < F.col("io_ts")) | (F.col("ps_ts") < F.col("io_ts")))
    backward.select("order_id", "io_ts", "re_ts", "ps_ts").write.mode("overwrite").parquet(f"{base}/backward")
    return stored.select("order_id", "sto_co", "region", "order_type", "io_ts", "ps_ts", "last_update",
                         "event_date", "load_ts")


# ---- history ------------------------------------------------------------------------------

def daily_funnel_history_job(spark: SparkSession, root: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Counts per day and site group over the whole history, non-empty combinations only."""
    return history.daily_funnel_history(Tables(spark, root).orders, spec)


def intraday_snapshots_job(spark: SparkSession, root: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """The day-to-date counts every hourly run would have shown, for every day of history."""
    return history.intraday_snapshots(Tables(spark, root).orders, spec)


def approx_distinct_services_job(spark: SparkSession, root: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Distinct services with an IO order per day and branch (exact, within any error bound)."""
    return approx.approx_distinct_services(Tables(spark, root).orders, spec)


def approx_lead_time_quantiles_job(spark: SparkSession, root: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Median and 90th percentile IO-to-PS lead time in hours per branch, from sketches."""
    return approx.approx_lead_time_quantiles(Tables(spark, root).orders, spec)


def _range(t: Tables, first, last):
    if first is None or last is None:
        lo, hi = event_date_range(t.orders)
        first = as_date(first) if first is not None else lo
        last = as_date(last) if last is not None else hi
    return as_date(first), as_date(last)


def daily_detail_history_job(spark: SparkSession, root: str, first=None, last=None,
                             spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Every day's export rows in one job, stored by report_date (a rerun replaces its days)."""
    t = Tables(spark, root)
    first, last = _range(t, first, last)
    rows = order_ops.daily_detail_history(t.orders, first, last, spec)
    path = job_dir(spark, "daily_detail_history", root, spec=spec)
    sinks.replace_days(rows, path, "report_date", first, last)
    stored = spark.read.parquet(path)
    return stored.where(F.col("report_date").between(F.lit(first), F.lit(last))).select(
        "report_date", "service_id", "order_id", "sto_co", "io_ts", "last_update")


BACKFILL_CHUNK_DAYS = 92


def report_backfill_job(spark: SparkSession, root: str, first=None, last=None,
                        spec: ReportSpec = DEFAULT_SPEC, chunk_days: int = BACKFILL_CHUNK_DAYS) -> DataFrame:
    """Area reports for every day of a range, stored by report_date.

    The orders are aggregated per site group and day, and that small aggregate is checkpointed to
    the shared folder; chunks of days are then built from it and written one by one. Every run
    rebuilds all days of its range, so orders that came late reach days stored before; a run that
    was stopped is simply run again.
    """
    t = Tables(spark, root)
    first, last = _range(t, first, last)
    shared_dir(spark)
    path = job_dir(spark, "report_backfill", root, spec=spec)
    aggregate = roster_and_daily_aggregate(t.orders, spec).checkpoint()
    for offset in range(0, (last - first).days + 1, chunk_days):
        lo = first + dt.timedelta(days=offset)
        hi = min(last, lo + dt.timedelta(days=chunk_days - 1))
        sinks.replace_partitions(report_backfill(t.orders, t.territory, t.targets, lo, hi, spec, aggregate), path, ["report_date"])
    stored = spark.read.parquet(path)
    return stored.where(F.col("report_date").between(F.lit(first), F.lit(last))).select(
        "report_date", "row_no", "branch", "wok", *COUNT_COLS,
        "target_io", "target_re", "target_ps", "pct_io", "pct_re", "pct_ps")


# ---- export and the scheduled run ----------------------------------------------------------

def daily_detail_export_job(spark: SparkSession, root: str, day=None, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """The day's export grid, written as a committed snapshot that replaces the previous one."""
    t = Tables(spark, root)
    d = resolve_day(t, day)
    grid = order_ops.detail_grid(order_ops.daily_detail(t.orders, d, spec))
    sinks.write_snapshot(grid, job_dir(spark, "daily_export", root, spec=spec), d.strftime("d%Y%m%d"))
    return grid


def report_consistency_check_job(spark: SparkSession, root: str, day=None,
                                 spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """The checks a day's reports must pass before a run publishes them."""
    t = Tables(spark, root)
    return consistency_checks(t.orders, t.territory, t.targets, resolve_day(t, day), spec)


def scheduled_report_run_job(spark: SparkSession, root: str, as_of=None, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """One scheduled or on-demand run: clock, reports, checks, export snapshot and published outputs."""
    from funnelkit.plans.run import scheduled_report_run
    return scheduled_report_run(spark, root, as_of, spec)


# ---- chains, model and forecast ------------------------------------------------------------

MODEL_TRAIN_BEFORE = dt.date(2024, 6, 1)
MODEL_SCORE_TO = dt.date(2024, 6, 23)
FORECAST_CUTOFF = dt.date(2024, 6, 17)
PROPOSED_MONTH = dt.date(2024, 6, 1)


def order_chain_roots_job(spark: SparkSession, root: str) -> DataFrame:
    """Each order's first order and depth along its chain of previous orders; NULL on cycles."""
    from funnelkit.operators.chains import order_chain_roots
    return order_chain_roots(Tables(spark, root).orders)


def household_links_job(spark: SparkSession, root: str) -> DataFrame:
    """Each order's household: orders connected by service, phone, device or order chain."""
    return household_links(Tables(spark, root).orders)


def ps_completion_model_job(spark: SparkSession, root: str, train_before=MODEL_TRAIN_BEFORE,
                            score_to=MODEL_SCORE_TO, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Scores recent new-sales orders with the chance of reaching PS within 7 days of IO."""
    from funnelkit.operators.model import ps_completion_model
    return ps_completion_model(Tables(spark, root).orders, spec, as_date(train_before), as_date(train_before),
                               as_date(score_to))


def io_day_forecast_job(spark: SparkSession, root: str, cutoff=FORECAST_CUTOFF,
                        spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Daily new-sales IO forecast per branch for the two weeks after the cutoff."""
    from funnelkit.operators.forecast import io_day_forecast
    return io_day_forecast(Tables(spark, root).orders, spec, as_date(cutoff))


def target_proposal_job(spark: SparkSession, root: str, month=PROPOSED_MONTH, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Daily targets of a month for every site and day type, proposed from the orders before it."""
    t = Tables(spark, root)
    return target_proposal(t.orders, t.territory, as_date(month), spec)


def day_end_projection_job(spark: SparkSession, root: str, first=FORECAST_CUTOFF, last=dt.date(2024, 6, 30),
                           spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """At each hourly run, every branch's orders so far and how many the day will end with."""
    from funnelkit.operators.projection import day_end_projection
    return day_end_projection(Tables(spark, root).orders, spec, as_date(first), as_date(last))


def attainment_history_job(spark: SparkSession, root: str, first=None, last=None,
                           spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Gated area and branch attainment for every day of the order history (or a range)."""
    t = Tables(spark, root)
    first, last = _range(t, first, last)
    return attainment_history(t.orders, t.territory, t.targets, first, last, spec)


def report_clock_job(spark: SparkSession, root: str, as_of=None, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """The clock that each run resolves: for a list of `as_of` times, or every scheduled run of the days with orders."""
    from funnelkit.plans.calendar import report_clock, scheduled_runs
    if as_of is None:
        return report_clock(scheduled_runs(Tables(spark, root).orders), spec)
    times = F.array(*[ntz_literal(as_timestamp(x)) for x in as_of])
    return report_clock(spark.range(1).select(F.explode(times).alias("as_of")), spec)


def scorecard_history_job(spark: SparkSession, root: str, first=None, last=None,
                          spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """The display scorecard of every day of the order history (or a range), as it would be published."""
    t = Tables(spark, root)
    first, last = _range(t, first, last)
    gated = attainment_history(t.orders, t.territory, t.targets, first, last, spec)
    return scorecard_history(gated, first, last, spec.total_label)


def month_to_date_attainment_job(spark: SparkSession, root: str, first=None, last=None,
                                 spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Attainment of each day and of its month so far, with the daily rate still needed to reach the month's target."""
    t = Tables(spark, root)
    first, last = _range(t, first, last)
    month_end = (last.replace(day=1) + dt.timedelta(days=31)).replace(day=1) - dt.timedelta(days=1)
    levels = levels_by_day(t.orders, t.territory, t.targets, first.replace(day=1), month_end, spec)
    return month_to_date(levels).where(F.col("report_date").between(F.lit(first), F.lit(last)))


def standings_history_job(spark: SparkSession, root: str, first=None, last=None,
                          spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Each day's standings of branches and areas on core and on all products, and the places gained since the day before."""
    t = Tables(spark, root)
    first, last = _range(t, first, last)
    gated = attainment_history(t.orders, t.territory, t.targets, first - dt.timedelta(days=1), last, spec)
    return standings(gated).where(F.col("report_date") >= F.lit(first))


def funnel_cube_job(spark: SparkSession, root: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Monthly milestone counts at every territory level, split in every way by product class, channel and segment."""
    return funnel_cube(Tables(spark, root).orders, spec)


def order_backlog_history_job(spark: SparkSession, root: str, first=None, last=None,
                              spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Orders open at the end of every day by branch and stage, and how long they had waited."""
    t = Tables(spark, root)
    return order_backlog_history(t.orders, *_range(t, first, last), spec)


def order_cohort_conversion_job(spark: SparkSession, root: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """The share of each week's orders that had reached RE and PS by every day after entry, per branch."""
    return order_cohort_conversion(Tables(spark, root).orders, spec)


def fallout_recovery_job(spark: SparkSession, root: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """How many orders that fell out were ordered again and got service after all, by branch and reason."""
    return fallout_recovery(Tables(spark, root).orders, spec)


def conformed_orders_job(spark: SparkSession, root: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Orders with keys in one spelling and territory from the dimension, stored as a table that each run replaces."""
    t = Tables(spark, root)
    path = job_dir(spark, "conformed_orders", root, spec=spec)
    return sinks.read_snapshot(spark, sinks.write_snapshot(conformed_orders(t.orders, t.territory, spec), path, "orders", "parquet"), "parquet")


def report_restatement_job(spark: SparkSession, root: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Area figures of past days that change once the change feed is merged, and by how much."""
    t = Tables(spark, root)
    return report_restatement(merge.snapshot_state(t.orders), order_changes_merge_job(spark, root), spec)


def nightly_refresh_job(spark: SparkSession, root: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Merge the change feed, rebuild and check every day's reports, and republish the days that changed."""
    from funnelkit.plans.nightly import check_days, publish_days, refreshed_reports
    t = Tables(spark, root)
    shared_dir(spark)
    merged = order_changes_merge_job(spark, root)
    before, after = (roster_and_daily_aggregate(orders, spec).checkpoint() for orders in (merge.snapshot_state(t.orders), merged))
    reports = refreshed_reports(before, after, t.territory, t.targets, spec).checkpoint()
    check_days(reports, after, merged, spec)
    return publish_days(reports, job_dir(spark, "nightly_refresh", root, spec=spec))
