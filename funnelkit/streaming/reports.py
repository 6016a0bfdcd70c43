"""Area reports built from streamed counts instead of the order table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Set

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.functions.clock import ReportClock, as_date
from funnelkit.operators.funnel import dimension_sites, zero_fill_from_counts
from funnelkit.operators.levels import LEVEL_AREA, headline_metrics, level_report, region_total, target_gate
from funnelkit.plans import board
from funnelkit.plans.reports import level_reports_by_day, levels_from_counts, null_safe_left_join
from funnelkit.sources.tables import scan_targets, scan_territory
from funnelkit.streaming.pipelines import STORED_COUNTS, read_stored
from funnelkit.spec import COUNT_COLS, GROUP_KEYS, DEFAULT_SPEC, ReportSpec


#: Stands for the day of tables without any.
NO_DAY = dt.date(1970, 1, 1)


def live_area_report(spark: SparkSession, root: str, counts: DataFrame, day,
                     spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """The area report for `day` from stored live counts.

    Every site group with a scope event on any day is a site row (zeros when
    it has none on the day); idle sites are region sites no group covers.
    """
    day = as_date(day)
    clock = ReportClock.for_day(day, spec)
    roster = counts.select(*GROUP_KEYS).distinct()
    on_day = counts.where(F.col("report_date") == F.lit(day)).select(*GROUP_KEYS, *COUNT_COLS)
    keyed = null_safe_left_join(roster, on_day, GROUP_KEYS).select(
        *GROUP_KEYS, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in COUNT_COLS])
    dim = scan_territory(spark, root)
    rows = zero_fill_from_counts(keyed, dimension_sites(dim, spec.dimension_region))
    return level_report(rows, dim, scan_targets(spark, root), LEVEL_AREA, F.lit(clock.period), F.lit(clock.day_type))


def _day_range(counts: DataFrame) -> tuple[dt.date, dt.date]:
    """First and last day with counts; any one day when there are none."""
    first, last = counts.agg(F.min("report_date"), F.max("report_date")).first()
    return (first, last) if first else (NO_DAY, NO_DAY)


def day_sources(spark: SparkSession, root: str, counts: DataFrame) -> dict[str, str]:
    """For every day with counts, a digest of all that its reports are made from: its counts, all site groups, territory and targets."""
    digest = lambda columns: F.sum(F.xxhash64(*columns).cast("decimal(20,0)")).cast("string")
    shared = [rows.select(digest(rows.columns)).first()[0]
              for rows in (counts.select(*GROUP_KEYS).distinct(), scan_territory(spark, root), scan_targets(spark, root))]
    days = counts.groupBy("report_date").agg(digest(counts.columns)).collect()
    return {day.isoformat(): f"{own} {shared}" for day, own in days}


def live_levels(spark: SparkSession, root: str, counts: DataFrame, days: Set[str], spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Gated area and branch rows of the given days, from live counts of all days."""
    wanted = [dt.date.fromisoformat(d) for d in sorted(days)]
    first, last = (wanted[0], wanted[-1]) if wanted else (NO_DAY, NO_DAY)
    levels = levels_from_counts(counts.select(*GROUP_KEYS).distinct(), counts, scan_territory(spark, root), scan_targets(spark, root), first, last, spec)
    return target_gate(levels).where(F.col("report_date").isin(wanted))


def live_scorecard(levels: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """Every day's scorecard as cells under three header levels."""
    total = region_total(levels.where("level = 'branch'"), ["report_date"])
    card = board.scorecard(levels, total, spec.total_label, ["report_date"])
    return board.three_header_levels(board.scorecard_cells(card, ["report_date"])).select(
        "report_date", "row_no", "territory", "row_kind", "col_no", "header_1", "header_2", "header_3", "value", "band")


def live_digests(levels: DataFrame, boards: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """One text digest per day from its boards (`line` included) and headline figures."""
    headline = headline_metrics(region_total(levels.where("level = 'branch'"), ["report_date"]), ["report_date"])
    title = F.concat(F.lit("Order funnel of "), F.col("report_date").cast("string"), F.lit(", live"))
    return board.digest_texts(boards, headline, title, spec.total_label, ["report_date"])


def closing_area_reports(spark: SparkSession, root: str, closed_path: str, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """The area report of every closed day, from the stored closed counts.

    Site rows per day are the groups with a non-late event on any closed day
    plus the region's idle sites; each day uses its own period and day type.
    """
    closed = read_stored(spark, closed_path, STORED_COUNTS)
    roster = closed.select(*GROUP_KEYS).distinct()
    dim = scan_territory(spark, root)
    report = level_reports_by_day(roster, closed, dim, scan_targets(spark, root),
                                  dimension_sites(dim, spec.dimension_region), *_day_range(closed), LEVEL_AREA)
    closed_days = closed.select("report_date").distinct()
    return report.join(closed_days, "report_date", "left_semi")
