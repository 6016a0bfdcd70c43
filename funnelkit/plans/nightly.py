"""The nightly refresh: reports of all days from the merged orders, checked as a whole and republished where they changed."""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelkit.operators.funnel import scope_filter
from funnelkit.operators.levels import target_gate
from funnelkit.plans.checks import ConsistencyError
from funnelkit.plans.reports import levels_from_counts, null_safe_left_join, split_roster
from funnelkit.sources import sinks
from funnelkit.spec import COUNT_COLS, GROUP_KEYS, MILESTONE_TS, MILESTONES, PCT_COLS, TARGET_COLS, ReportSpec

MEASURES = [*COUNT_COLS, *TARGET_COLS, *PCT_COLS]


#: Stands for the range of days when there are no orders.
NO_DAY = dt.date(1970, 1, 1)


def refreshed_reports(before: DataFrame, after: DataFrame, dim: DataFrame, targets: DataFrame, spec: ReportSpec) -> DataFrame:
    """Gated area and branch rows of every day with orders before or after the merge; `changed` marks those that the merge alters.

    `before` and `after` are the orders' counts per site group and day (roster_and_daily_aggregate), stored or checkpointed.
    """
    days = before.unionByName(after).where("report_date IS NOT NULL").select("report_date").distinct()
    first, last = (day or NO_DAY for day in days.agg(F.min("report_date"), F.max("report_date")).first())

    def levels(counts: DataFrame) -> DataFrame:
        return target_gate(levels_from_counts(*split_roster(counts, GROUP_KEYS), dim, targets, first, last, spec)).join(days, "report_date", "left_semi")

    old = levels(before).select("report_date", "level", "name", F.struct(*MEASURES).alias("_before"))
    both = null_safe_left_join(levels(after), old, ["report_date", "level", "name"])
    return both.select("report_date", "level", "name", "branch", "row_no", *MEASURES, (~F.struct(*MEASURES).eqNullSafe(F.col("_before"))).alias("changed"))


def check_days(reports: DataFrame, counts: DataFrame, orders: DataFrame, spec: ReportSpec) -> None:
    """Raises ConsistencyError unless, on every day, areas add up to branches and site counts to what the orders themselves say."""
    times = F.array(*[F.struct(F.to_date(MILESTONE_TS[m]).alias("report_date"), *[F.lit(int(m == k)).cast("long").alias(k) for k in MILESTONES])
                      for m in MILESTONES])
    direct = scope_filter(orders, spec.scope_regions, spec.order_type).select(F.lit("orders").alias("level"), F.inline(times))
    stacked = (reports.select("level", "report_date", *MILESTONES).unionByName(direct)
               .unionByName(counts.select(F.lit("site").alias("level"), "report_date", *MILESTONES)).where("report_date IS NOT NULL"))
    total = lambda level, m: F.coalesce(F.sum(F.when(F.col("level") == level, F.col(m))), F.lit(0))
    wrong = [total(one, m) != total(other, m) for one, other in (("area", "branch"), ("site", "orders")) for m in MILESTONES]
    failed = stacked.groupBy("report_date").agg(F.greatest(*wrong).alias("wrong")).where("wrong").agg(F.count("*"), F.min("report_date")).first()
    if failed[0]:
        raise ConsistencyError(f"reports of {failed[0]} days do not add up, the first on {failed[1]}")


def _stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path).select(schema.names)
    except AnalysisException:  # nothing has been published yet
        return spark.createDataFrame([], schema)


def publish_days(reports: DataFrame, path: str) -> DataFrame:
    """Replaces the stored days whose rows differ from `reports`, and returns the table. `reports` must be checkpointed.

    A run that stops in between leaves some days for the next one, which finds them by the same comparison.
    """
    spark, schema = reports.sparkSession, reports.schema
    sides = reports.withColumn("_side", F.lit(1)).unionByName(_stored(spark, path, schema).withColumn("_side", F.lit(-1)))
    rows = sides.groupBy(*schema.names).agg((F.sum("_side") != 0).alias("_differs"), F.max("_side").alias("_side"))
    # at most one row for each day of the calendar
    days = dict(rows.groupBy("report_date").agg(F.max("_side") > 0, F.max("_differs").alias("_differs")).where("_differs").drop("_differs").collect())
    if days:
        sinks.replace_partitions(reports.where(F.col("report_date").isin(list(days))), path, ["report_date"])
    for day in (day for day, has_rows in days.items() if not has_rows):
        sinks.clear_partition(spark, path, "report_date", day.isoformat())
    return _stored(spark, path, schema)
