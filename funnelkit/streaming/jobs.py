"""Runnable streaming jobs: each takes (spark, root), drives its stream over what is
available (restartable from its checkpoint) and returns the stored result."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.operators.lifecycle import stalled_orders
from funnelkit.plans import board
from funnelkit.sources import sinks
from funnelkit.sources.parts import PartTable
from funnelkit.sources.storage import job_dir
from funnelkit.spec import COUNT_COLS, DEFAULT_SPEC, GROUP_KEYS, ReportSpec
from funnelkit.streaming import events as ev_ops
from funnelkit.streaming import pipelines
from funnelkit.streaming.reports import NO_DAY, closing_area_reports, day_sources, live_area_report, live_digests, live_levels, live_scorecard

DAY_COUNT_COLS = ["report_date", *GROUP_KEYS, *COUNT_COLS]


def milestone_stream_ingest_job(spark: SparkSession, root: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Ingest the milestone event stream once per event_id into a table partitioned by event day."""
    paths = pipelines.run_live_counts(spark, root, spec)
    return pipelines.read_stored(spark, paths["events"], pipelines.STORED_EVENTS).select(*pipelines.EVENT_COLS)


def live_day_counts_job(spark: SparkSession, root: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Per-day site counts kept current as milestone events stream in; late events still count."""
    paths = pipelines.run_live_counts(spark, root, spec)
    return pipelines.live_counts(spark, paths).read().select(*DAY_COUNT_COLS)


def _live_output(spark: SparkSession, root: str, name: str, build: Callable[[SparkSession, dict[str, str]], DataFrame], spec: ReportSpec) -> DataFrame:
    """Runs the live counts with one output that is rebuilt after each batch, and returns its latest version."""
    def refresh(session: SparkSession, paths: dict[str, str]) -> None:
        sinks.write_snapshot(build(session, paths), f"{paths['outputs']}/{name}", "live", "parquet")
    paths = pipelines.run_live_counts(spark, root, spec, refresh=refresh)
    return sinks.read_latest_snapshot(spark, f"{paths['outputs']}/{name}", "parquet")


def stream_live_area_report_job(spark: SparkSession, root: str, day=None, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """The area report of a day (default: the latest event day), rebuilt from live counts after each batch."""
    def build(session: SparkSession, paths: dict[str, str]) -> DataFrame:
        events = pipelines.read_stored(session, paths["events"], pipelines.STORED_EVENTS)
        latest = day or events.select(F.max(pipelines.DAY_COL)).first()[0] or NO_DAY
        return live_area_report(session, root, pipelines.live_counts(session, paths).read(), latest, spec)
    return _live_output(spark, root, f"area_report-{day or 'latest'}", build, spec)


def _live_days(spark: SparkSession, root: str, outputs: dict[str, Callable[[DataFrame], DataFrame]], spec: ReportSpec) -> dict[str, DataFrame]:
    """Runs the live counts with outputs made from every day's levels; a batch replaces only days for which something changed."""
    def table(session: SparkSession, paths: dict[str, str], name: str) -> PartTable:
        schema = outputs[name](live_levels(session, root, session.createDataFrame([], pipelines.STORED_COUNTS), set(), spec)).schema
        return PartTable(session, f"{paths['outputs']}/{name}", "report_date", schema)

    def refresh(session: SparkSession, paths: dict[str, str]) -> None:
        counts = pipelines.live_counts(session, paths).read().checkpoint()
        sources = day_sources(session, root, counts)
        levels: dict[frozenset[str], DataFrame] = {}  # outputs that lack the same days share their levels
        for name, build in outputs.items():
            stored = table(session, paths, name)
            stale = frozenset(stored.stale(sources))
            if stale and stale not in levels:
                levels[stale] = live_levels(session, root, counts, stale, spec).checkpoint()
            stored.update(sources, build(levels[stale]) if stale else None)

    paths = pipelines.run_live_counts(spark, root, spec, refresh=refresh)
    return {name: table(spark, paths, name).read() for name in outputs}


def live_scorecard_job(spark: SparkSession, root: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Every day's display scorecard as cells under three header levels, kept current as events arrive."""
    return _live_days(spark, root, {"scorecard": lambda levels: live_scorecard(levels, spec)}, spec)["scorecard"]


def live_leaderboards_job(spark: SparkSession, root: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Every day's four leaderboards, kept current as events arrive; a text digest per day is stored beside them."""
    boards = lambda levels: board.leaderboards(levels, ["report_date"])
    outputs = {"digests": lambda levels: live_digests(levels, boards(levels), spec), "leaderboards": lambda levels: boards(levels).drop("line")}
    return _live_days(spark, root, outputs, spec)["leaderboards"]


def stalled_order_alerts_job(spark: SparkSession, root: str, wait_days: int = 7, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Orders not in service within `wait_days` of entry; each batch of events raises and withdraws alerts."""
    def build(session: SparkSession, paths: dict[str, str]) -> DataFrame:
        return stalled_orders(pipelines.read_stored(session, paths["events"], pipelines.STORED_EVENTS), spec, wait_days)
    return _live_output(spark, root, f"stalled_orders-{wait_days}", build, spec)


def day_closing_job(spark: SparkSession, root: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Each closed day's final counts, emitted once after the grace period, without late events."""
    paths = pipelines.run_day_closing(spark, root, spec)
    return pipelines.read_stored(spark, paths["closed"], pipelines.STORED_COUNTS).select(*DAY_COUNT_COLS)


def late_event_audit_job(spark: SparkSession, root: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Per day, the scope events the day closing left out as late and the longest delay."""
    paths = pipelines.run_day_closing(spark, root, spec)
    return ev_ops.late_event_summary(pipelines.read_stored(spark, paths["late"], pipelines.STORED_EVENTS), spec)


def closing_area_reports_job(spark: SparkSession, root: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Closed days' area reports from the stored closed counts, stored by report_date."""
    paths = pipelines.run_day_closing(spark, root, spec)
    report = closing_area_reports(spark, root, paths["closed"], spec)
    out = job_dir(spark, f"closing_reports_{pipelines.STATE_VERSION}", root, spec=spec)
    sinks.replace_partitions(report, out, ["report_date"])
    return spark.read.schema(report.schema).parquet(out).select(
        "report_date", "row_no", "branch", "wok", *COUNT_COLS,
        "target_io", "target_re", "target_ps", "pct_io", "pct_re", "pct_ps")


def change_feed_stream_merge_job(spark: SparkSession, root: str) -> DataFrame:
    """The order change feed applied as a stream to the current order state."""
    paths = pipelines.run_change_merge(spark, root)
    return pipelines.latest_state(spark, root, paths).select(
        "order_id", "order_status", "process_state", "ps_ts", "last_update", "source")
