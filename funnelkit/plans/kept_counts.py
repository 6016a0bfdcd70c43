"""Site counts kept as a table, so that reports need not read all orders each time.

Counts are kept per partition of the order table (an event_date) with a record of the files that the partition
was counted from. Bringing them up to date reads the files' names, then only the orders of partitions whose
files are new or changed. Reports add the partitions up: a site whose orders are all older still has its row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelkit.operators.funnel import class_count_aggs, milestone_events, scope_filter
from funnelkit.sources.parts import PartTable, part_name
from funnelkit.spec import COUNT_COLS, GROUP_KEYS, MILESTONES, ReportSpec

KEPT_COUNTS = T.StructType(
    [T.StructField("event_date", T.DateType())] + [T.StructField(k, T.StringType()) for k in GROUP_KEYS]
    + [T.StructField("report_date", T.DateType())] + [T.StructField(c, T.LongType()) for c in ("orders", *COUNT_COLS)])


def partition_counts(orders: DataFrame, spec: ReportSpec) -> DataFrame:
    """Counts of scope rows per partition and site group: one row for each day with milestones, and one without a day for the number of orders."""
    keys = ["event_date", *GROUP_KEYS]
    events = milestone_events(scope_filter(orders, spec.scope_regions, spec.order_type), keys, presence=True)
    hit = {m: F.col("milestone") == m for m in MILESTONES}
    return events.groupBy(*keys, "report_date").agg(
        F.count(F.when(F.col("milestone").isNull(), 1)).alias("orders"), *class_count_aggs(hit, spec.alt_patterns)).select(KEPT_COUNTS.names)


def partition_files(orders: DataFrame) -> dict[str, str]:
    """For each partition of a file-based order table, a digest of the names, sizes and times of its files.

    With partitioned folders this reads no order column at all.
    """
    file = F.struct("_metadata.file_path", "_metadata.file_size", F.col("_metadata.file_modification_time").cast("string").alias("changed"))
    listed = orders.select(part_name(F.col("event_date")).alias("part"), file.alias("file")).distinct()
    return dict(listed.groupBy("part").agg(F.sha1(F.to_json(F.array_sort(F.collect_list("file"))))).collect())


def refresh(orders: DataFrame, table: PartTable, spec: ReportSpec) -> set[str]:
    """Brings the kept counts in line with the orders and returns the partitions that were counted."""
    files = partition_files(orders)
    stale = table.stale(files)
    changed = orders
    if stale and len(stale) < len(files):
        days = [dt.date.fromisoformat(part) for part in stale if part]
        changed = orders.where(F.col("event_date").isin(days) | (F.col("event_date").isNull() if "" in stale else F.lit(False)))
    table.update(files, partition_counts(changed, spec) if stale else None)
    return stale


def counts_on_day(kept: DataFrame, day: dt.date) -> DataFrame:
    """Every site group of all orders with its counts of one day, as counted from the orders themselves."""
    today = F.col("report_date") == F.lit(day)
    return kept.groupBy(*GROUP_KEYS).agg(*[F.coalesce(F.sum(F.when(today, F.col(c))), F.lit(0)).cast("long").alias(c) for c in COUNT_COLS])
