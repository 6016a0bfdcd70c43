"""Report clocks as a table: which day, target month and day type each run reports.

Scheduled runs fire at minute 15 of every hour from 10:00 to 23:00, and at 08:15 of the next
morning for the closing run. Resolving them as a table lets a backfill or an audit see what each
run used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.functions.clock import day_type, is_closing, label_time, period_key, report_date
from funnelkit.spec import DEFAULT_SPEC, ReportSpec

#: Minutes from a day's midnight to each of its runs.
RUN_MINUTES = [*(hour * 60 + 15 for hour in range(10, 24)), (24 + 8) * 60 + 15]


def scheduled_runs(days: DataFrame) -> DataFrame:
    """The runs (as_of) that report each distinct `event_date`."""
    minutes = F.explode(F.array(*map(F.lit, RUN_MINUTES))).alias("minutes")
    return days.where("event_date IS NOT NULL").select("event_date").distinct().select("event_date", minutes).select(
        (F.col("event_date").cast("timestamp_ntz") + F.make_dt_interval(mins=F.col("minutes"))).alias("as_of"))


def report_clock(runs: DataFrame, spec: ReportSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per distinct `as_of` with the clock it resolves."""
    day = report_date("as_of", spec)
    return runs.select("as_of").distinct().select(
        "as_of", day.alias("report_date"), period_key(day).alias("period"), day_type(day).alias("day_type"),
        is_closing("as_of", spec).alias("closing"), label_time("as_of", spec).alias("label_time"))
