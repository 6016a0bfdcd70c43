"""Funnel history: day-by-day counts and the hourly day-to-date snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.operators.funnel import daily_counts, milestone_events, scope_filter
from funnelkit.spec import GROUP_KEYS, MILESTONES


def daily_funnel_history(orders: DataFrame, spec) -> DataFrame:
    """Nine counts per (day, site group) over all history; only non-empty combinations.

    Each scope row is unpivoted into its reached milestones (at most three) and
    one aggregate keyed by (day, group) counts them: a single shuffle of
    partially aggregated rows.
    """
    scope = scope_filter(orders, spec.scope_regions, spec.order_type)
    return daily_counts(milestone_events(scope), spec.alt_patterns)


FIRST_TICK_HOUR = 10
LAST_TICK_HOUR = 23
TICK_MINUTE = 15
N_HOURLY = LAST_TICK_HOUR - FIRST_TICK_HOUR + 1


def tick_time(day: Column, idx: Column) -> Column:
    """Tick idx of a day: idx 0..13 are 10:15..23:15, idx 14 is the next day's closing run."""
    midnight = F.to_timestamp_ntz(F.date_format(day, "yyyy-MM-dd"))
    hourly = midnight + F.make_dt_interval(F.lit(0), idx + FIRST_TICK_HOUR, F.lit(TICK_MINUTE))
    closing = midnight + F.make_dt_interval(F.lit(1), F.lit(8), F.lit(TICK_MINUTE))
    return F.when(idx < N_HOURLY, hourly).otherwise(closing)


def tick_index(day: Column, ts: Column) -> Column:
    """The first tick of `day` at or after a time of that day."""
    late = F.timestamp_diff("MICROSECOND", tick_time(day, F.lit(0)), ts)
    return F.when(late <= 0, F.lit(0)).otherwise(F.least(F.ceil(late / F.lit(3_600_000_000)), F.lit(N_HOURLY))).cast("int")


def intraday_snapshots(orders: DataFrame, spec) -> DataFrame:
    """For every day and active site group, the day-to-date counts at each hourly run.

    Each milestone is placed at the first tick at or after its time and counted there. One row per day
    and group then holds its ticks, and running sums inside that row give the day-to-date counts.
    """
    ev = milestone_events(scope_filter(orders, spec.scope_regions, spec.order_type))
    per_tick = ev.groupBy("report_date", *GROUP_KEYS, tick_index(F.col("report_date"), F.col("ts")).alias("tick")).agg(
        *[F.count(F.when(F.col("milestone") == m, 1)).alias(m) for m in MILESTONES])
    groups = per_tick.groupBy("report_date", *GROUP_KEYS).agg(F.collect_list(F.struct("tick", *MILESTONES)).alias("counts"))
    ticks = groups.select("*", F.explode(F.sequence(F.lit(0), F.lit(N_HOURLY))).alias("idx"))
    until = lambda m: F.aggregate("counts", F.lit(0).cast("long"), lambda done, x: done + F.when(x["tick"] <= F.col("idx"), x[m]).otherwise(0))
    return ticks.select("report_date", tick_time(F.col("report_date"), F.col("idx")).alias("tick"), *GROUP_KEYS, *[until(m).alias(m) for m in MILESTONES])
