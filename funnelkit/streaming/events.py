"""Batch operators over milestone events, shared by the streaming jobs and their tests.

An event carries one milestone of one order with the order's keys copied at
emit time. Redelivered events are exact copies with the same event_id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.operators.funnel import class_count_aggs
from funnelkit.sources.storage import shared_dir
from funnelkit.spec import COUNT_COLS, GROUP_KEYS

# Milestone names as the event stream spells them, mapped to report milestones.
EVENT_MILESTONES = {"IO": "io", "RE": "re", "PS": "ps"}


def scope_events(events: DataFrame, spec) -> DataFrame:
    """Events in the report scope (exact region and order type) with a known milestone."""
    return events.where(
        F.col("region").isin(list(spec.scope_regions)) & (F.col("order_type") == spec.order_type)
        & F.col("milestone").isin(list(EVENT_MILESTONES)))


def event_day(col: str = "event_ts"):
    return F.to_date(F.col(col))


def day_counts(events: DataFrame, spec) -> DataFrame:
    """Nine counts per (report_date, site group) of distinct scope events."""
    ev = scope_events(events, spec).withColumn("report_date", event_day())
    hit = {m: F.col("milestone") == name for name, m in EVENT_MILESTONES.items()}
    return (ev.groupBy("report_date", *GROUP_KEYS).agg(*class_count_aggs(hit, spec.alt_patterns))
            .select("report_date", *GROUP_KEYS, *COUNT_COLS))


def day_close_time(grace_minutes: int, day: Column | None = None):
    """The moment a day (by default the event's) stops accepting events: its end plus the grace period."""
    return F.to_timestamp_ntz(F.date_format(F.date_add(event_day() if day is None else day, 1), "yyyy-MM-dd")) + \
        F.make_dt_interval(F.lit(0), F.lit(0), F.lit(grace_minutes))


def prefix_max_before(events: DataFrame, carried_max=None, slices: int | None = None) -> DataFrame:
    """Add `seen_max`: the greatest event_ts among events that arrived strictly before each event.

    Arrival order is (ingest_ts, event_id), unique once events are distinct.
    The scan is distributed: events are range-partitioned into `slices`
    equal-sized runs of arrivals (however bursty the arrivals are), each run's
    maximum is taken, a running maximum over the runs (one row per run) gives
    what arrived before each run, and a running maximum inside each run
    finishes the job. `carried_max` (a Column or None) is the maximum of
    everything that arrived before these events.

    Range bounds come from sampling, which differs between executions, so the
    sliced rows are checkpointed to the shared folder once: every consumer
    (and any recomputation after a lost executor) then sees the same slices.
    """
    spark = events.sparkSession
    shared_dir(spark)
    n = slices or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (events.repartitionByRange(n, "ingest_ts", "event_id")
              .withColumn("_slice", F.spark_partition_id()).checkpoint())
    per_slice = ranged.groupBy("_slice").agg(F.max("event_ts").alias("_slice_max"))
    before = per_slice.select(
        "_slice",
        F.max("_slice_max").over(Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1))
        .alias("_before_slice"))
    inside = Window.partitionBy("_slice").orderBy("ingest_ts", "event_id").rowsBetween(Window.unboundedPreceding, -1)
    ev = ranged.withColumn("_inside", F.max("event_ts").over(inside)).join(before, "_slice", "left")
    parts = [F.col("_before_slice"), F.col("_inside")]
    if carried_max is not None:
        parts.append(carried_max)
    return ev.withColumn("seen_max", F.greatest(*parts)).drop("_slice", "_before_slice", "_inside")


def mark_late(events: DataFrame, grace_minutes: int, carried_max=None) -> DataFrame:
    """Add `late`: the day's end plus grace is not after the greatest event_ts seen before arrival."""
    ev = prefix_max_before(events, carried_max)
    late = F.coalesce(day_close_time(grace_minutes) <= F.col("seen_max"), F.lit(False))
    return ev.withColumn("late", late).drop("seen_max")


def day_closing_batch(events: DataFrame, spec) -> DataFrame:
    """Closed-day counts of a whole event history at once (the stream's result, as a batch)."""
    distinct = events.dropDuplicates(["event_id"])
    marked = mark_late(distinct, spec.grace_minutes)
    stream_max = distinct.select(F.max("event_ts")).scalar()
    kept = marked.where(~F.col("late"))
    counts = day_counts(kept, spec)
    return counts.where(day_close_time(spec.grace_minutes, F.col("report_date")) <= stream_max)


def late_event_summary(late_events: DataFrame, spec) -> DataFrame:
    """Per day: distinct late scope events and the longest delay in whole minutes (rounded down)."""
    ev = scope_events(late_events, spec).dropDuplicates(["event_id"])
    delay = F.timestamp_diff("MICROSECOND", F.col("event_ts"), F.col("ingest_ts"))
    return ev.groupBy(event_day().alias("report_date")).agg(
        F.count(F.lit(1)).alias("late_events"),
        F.floor(F.max(delay) / F.lit(60_000_000)).cast("long").alias("max_delay_minutes"))
