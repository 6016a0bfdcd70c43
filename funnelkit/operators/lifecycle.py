"""How long orders take and where they wait: backlog by day, cohorts by week, and stalled orders."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.operators.funnel import scope_filter

HOUR_US = 3_600_000_000


def entered_orders(orders: DataFrame, spec) -> DataFrame:
    """Scope orders with an IO time, once each (repeated rows are copies)."""
    scope = scope_filter(orders, spec.scope_regions, spec.order_type)
    return scope.where(F.col("io_ts").isNotNull()).dropDuplicates(["order_id"])


def order_backlog_history(orders: DataFrame, first: dt.date, last: dt.date, spec) -> DataFrame:
    """Orders open at the end of each day in [first, last], by branch and last stage reached.

    An order stands in a stage for one run of days. Orders with the same run are counted together
    before runs are spread over their days, so the spread rows depend on days, not on orders.
    """
    closed = F.least(*[F.to_date(c) for c in ("ps_ts", "completed_ts", "fallout_ts")])
    leaves = F.coalesce(closed, F.lit(last) + F.expr("INTERVAL 1 DAY")).cast("date")
    entered, ready = F.to_date("io_ts"), F.coalesce(F.to_date("re_ts"), leaves)
    stages = F.array(
        F.struct(F.lit("IO").alias("stage"), entered.alias("start"), F.least(ready, leaves).alias("stop")),
        F.struct(F.lit("RE").alias("stage"), F.greatest(entered, ready).alias("start"), leaves.alias("stop")))
    runs = entered_orders(orders, spec).select("branch", "io_ts", F.inline(stages))
    runs = runs.select("branch", "stage", "io_ts", F.greatest("start", F.lit(first)).alias("start"),
                       F.date_sub(F.least("stop", F.date_add(F.lit(last), 1)), 1).alias("end")).where("start <= end")
    age = F.timestamp_diff("MICROSECOND", F.col("io_ts"), F.date_add("start", 1).cast("timestamp_ntz"))
    alike = runs.groupBy("branch", "stage", "start", "end").agg(
        F.count(F.lit(1)).alias("n"), F.sum(age.cast("decimal(20,0)")).alias("waited"), F.min("io_ts").alias("oldest"))
    days = alike.select("*", F.explode(F.sequence("start", "end")).alias("report_date"))
    waited = F.col("waited") + F.col("n").cast("decimal(20,0)") * F.datediff("report_date", "start") * F.lit(24 * HOUR_US)
    return days.groupBy("report_date", "branch", "stage").agg(
        F.sum("n").alias("open_orders"), (F.sum(waited).cast("double") / F.sum("n") / HOUR_US).alias("mean_age_hours"), F.min("oldest").alias("oldest_io_ts"))


def order_cohort_conversion(orders: DataFrame, spec) -> DataFrame:
    """Per branch and week of entry, how many orders had reached RE and PS by each day after entry.

    Orders are counted by the day on which they reach a milestone; running sums over those few rows
    per cohort give the curve. `complete` tells whether the data reach that far for the whole cohort.
    """
    def lag(column: str):
        us = F.timestamp_diff("MICROSECOND", F.col("io_ts"), F.col(column))
        return F.when(us >= 0, F.floor(us / (24 * HOUR_US)).cast("int"))

    seen = F.array(*[F.struct(F.lit(m).alias("milestone"), day.alias("day_no"))
                     for m, day in (("io", F.lit(0)), ("re", lag("re_ts")), ("ps", lag("ps_ts")))])
    keys = ["cohort_week", "branch"]
    reached = entered_orders(orders, spec).select(
        F.trunc(F.to_date("io_ts"), "week").alias("cohort_week"), "branch", "io_ts", F.inline(seen)).where("day_no IS NOT NULL")
    counts = reached.groupBy(*keys, "day_no").agg(
        *[F.count(F.when(F.col("milestone") == m, 1)).alias(m) for m in ("io", "re", "ps")], F.max("io_ts").alias("latest"))
    cohort = Window.partitionBy(*keys)
    so_far = cohort.orderBy("day_no")
    steps = counts.select(
        *keys, "day_no", F.sum("io").over(cohort).alias("orders"), F.sum("re").over(so_far).alias("re_orders"), F.sum("ps").over(so_far).alias("ps_orders"),
        F.max("latest").over(cohort).alias("latest"), F.coalesce(F.lead("day_no").over(so_far) - 1, F.col("day_no")).alias("until"))
    days = steps.select(*keys, F.explode(F.sequence("day_no", "until")).alias("day_no"), "orders", "re_orders", "ps_orders", "latest")
    known_to = orders.select(F.max("last_update")).scalar()
    over = F.col("latest") + F.make_dt_interval(F.col("day_no") + 1)
    return days.select(*keys, "day_no", "orders", "re_orders", "ps_orders", (F.col("re_orders") / F.col("orders")).alias("re_share"),
                       (F.col("ps_orders") / F.col("orders")).alias("ps_share"), F.coalesce(over <= known_to, F.lit(False)).alias("complete"))


def stalled_orders(events: DataFrame, spec, wait_days: int = 7) -> DataFrame:
    """Orders without a PS event within `wait_days` of their entry, once the events reach past that deadline.

    `events` are distinct. The entry is the earliest scope event with milestone IO; PS events count in
    scope or not.
    """
    entered = F.col("region").isin(list(spec.scope_regions)) & (F.col("order_type") == spec.order_type) & (F.col("milestone") == "IO")
    rows = events.where("milestone IN ('IO', 'PS')")
    entry = F.min(F.when(entered, F.struct("event_ts", "event_id", "sto_co", "branch"))).alias("entry")
    orders = rows.groupBy("order_id").agg(entry, F.min(F.when(F.col("milestone") == "PS", F.col("event_ts"))).alias("ps_ts"))
    deadline = F.col("entry.event_ts") + F.make_dt_interval(F.lit(wait_days))
    found = orders.where("entry IS NOT NULL").select(
        "order_id", "entry.sto_co", "entry.branch", F.col("entry.event_ts").alias("io_ts"), deadline.alias("deadline"), "ps_ts")
    return found.where((F.col("deadline") <= events.select(F.max("event_ts")).scalar()) & (F.col("ps_ts").isNull() | (F.col("ps_ts") > F.col("deadline"))))


def fallout_recovery(orders: DataFrame, spec) -> DataFrame:
    """Orders that fell out, and how many of their services were ordered again and provisioned, by branch and reason.

    All times of a service are walked once from latest to earliest: the entries and provisionings passed
    before a fallout are those after it. No order is paired with another, however many a service has.
    """
    scope = scope_filter(orders, spec.scope_regions, spec.order_type).dropDuplicates(["order_id"])
    fell = F.col("fallout_ts").isNotNull() & F.col("ps_ts").isNull()
    none = F.lit(None).cast("timestamp_ntz")
    point = lambda when, at, fallout, entry, ps: F.when(when, F.struct(
        at.alias("at"), F.lit(fallout).alias("fallout"), F.lit(entry).alias("entry"), ps.alias("ps")))
    points = F.array_compact(F.array(
        point(fell, F.col("fallout_ts"), 1, 0, none),
        point(F.col("io_ts").isNotNull(), F.col("io_ts"), 0, 1, none),
        # a retry is entered and provisioned after the fallout, in whatever order its two times stand
        point(F.col("io_ts").isNotNull() & F.col("ps_ts").isNotNull(), F.least("io_ts", "ps_ts"), 0, 0, F.col("ps_ts"))))
    # an order without a service has no retries, and stands alone
    alone = F.when(F.col("service_id").isNull(), F.col("order_id"))
    keys = ["branch", "fallout_category", "fallout_reason"]
    walk = Window.partitionBy("service_id", "_alone").orderBy(F.desc("at"), F.desc("fallout")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = F.when(F.col("io_ts") > F.col("fallout_ts"), 1).otherwise(0)
    seen = (scope.select("service_id", alone.alias("_alone"), *keys, "fallout_ts", own.alias("_own"), F.inline(points))
            .withColumns({"_entries": F.sum("entry").over(walk), "_ps": F.min("ps").over(walk)}).where("fallout = 1"))
    hours = F.expr("timestampdiff(MICROSECOND, fallout_ts, _ps)") / HOUR_US
    return seen.groupBy(*keys).agg(
        F.count("*").alias("fallen_out"), F.count(F.when(F.col("_entries") > F.col("_own"), 1)).alias("retried"),
        F.count("_ps").alias("recovered"), F.avg(hours).alias("mean_recovery_hours"))
