"""One scheduled or on-demand run: clock, reports, checks, export and publication.

Outputs of a run are stored per run id (the as_of clock), so a rerun with the
same as_of replaces its own outputs and never appends. The export is a
committed snapshot that replaces the previous one only when it is complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.functions.clock import ReportClock, ntz_literal
from funnelkit.operators import orders as order_ops
from funnelkit.operators.levels import headline_metrics, region_total, target_gate
from funnelkit.plans import board
from funnelkit.plans.checks import consistency_checks, require_passed
from funnelkit.plans.kept_counts import KEPT_COUNTS, counts_on_day, refresh
from funnelkit.plans.reports import day_levels, latest_event_day, split_levels
from funnelkit.sources import sinks
from funnelkit.sources.parts import PartTable
from funnelkit.sources.storage import job_dir
from funnelkit.sources.tables import Tables
from funnelkit.spec import DEFAULT_SPEC, ReportSpec

RUN_COL = "run_id"


def _publish(df: DataFrame, path: str, run_id: str) -> None:
    sinks.replace_partitions(df.withColumn(RUN_COL, F.lit(run_id)), path, [RUN_COL])


def scheduled_report_run(spark: SparkSession, root: str, as_of=None, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Run the report for `as_of` (default: the closing run of the latest event day).

    The day's site counts come from the kept table, which first takes in the order
    partitions that changed; area and branch rows are built from them once and
    reused by the status, the checks and every output. Of the orders themselves only
    changed partitions and the day's own rows, for the checks and the export, are read. A no-data run publishes
    only its status and withdraws what an earlier run of the same clock published.
    """
    t = Tables(spark, root)
    if as_of is None:
        as_of = ReportClock.for_day(latest_event_day(t.orders), spec).as_of
    clock = ReportClock.at(as_of, spec)
    run_id = clock.as_of.strftime("r%Y%m%d%H%M%S")
    base = job_dir(spark, "scheduled_run", root, spec=spec)

    kept = PartTable(spark, job_dir(spark, "kept_counts", root, spec=spec), "event_date", KEPT_COUNTS)
    refresh(t.orders, kept, spec)
    counts = counts_on_day(kept.read(), clock.report_date).checkpoint()
    levels = day_levels(t.orders, t.territory, t.targets, clock.report_date, spec, counts).persist()
    area, branch = split_levels(levels)
    try:
        status = board.report_status(area, branch, clock.report_date).first()
        export_rows = 0
        if status["status"] == "ok":
            require_passed(consistency_checks(t.orders, t.territory, t.targets, clock.report_date, spec,
                                              counts, levels))
            grid = order_ops.detail_grid(order_ops.daily_detail(t.orders, clock.report_date, spec))
            export_rows = sinks.read_snapshot(spark, sinks.write_snapshot(grid, f"{base}/export", run_id)).count()
            gated = target_gate(levels)
            total = region_total(gated.where(F.col("level") == "branch"))
            card = board.scorecard(gated, total, spec.total_label)
            boards = board.leaderboards(gated)
            _publish(card, f"{base}/scorecard", run_id)
            _publish(board.scorecard_cells(card), f"{base}/scorecard_cells", run_id)
            _publish(boards, f"{base}/leaderboards", run_id)
            _publish(board.digest(boards, headline_metrics(total), clock, spec.total_label),
                     f"{base}/digest", run_id)
        else:
            for output in ("scorecard", "scorecard_cells", "leaderboards", "digest"):
                sinks.clear_partition(spark, f"{base}/{output}", RUN_COL, run_id)
        summary = board.report_status(area, branch, clock.report_date).select(
            ntz_literal(clock.as_of).alias("as_of"), "report_date",
            F.lit(clock.period).alias("period"), F.lit(clock.day_type).alias("day_type"),
            F.lit(clock.closing).alias("closing"), "status", "area_rows", "branch_rows",
            F.when(F.col("status") == "ok", F.lit(export_rows)).otherwise(F.lit(0)).cast("long").alias("export_rows"))
        _publish(summary, f"{base}/runs", run_id)
    finally:
        levels.unpersist()
    return spark.read.parquet(f"{base}/runs").where(F.col(RUN_COL) == run_id).drop(RUN_COL)
