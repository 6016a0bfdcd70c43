"""How many orders each branch will have entered by the end of the running day, at every hourly run.

What is still to come is judged from two sides: by how the day has gone so far, and by what days like it have
brought. The more of a usual day has passed, the more the day's own orders count; the more a branch's days
differ from each other, the sooner they do. Both come from the same counts per branch, day and hour.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.operators.funnel import scope_filter
from funnelkit.operators.history import N_HOURLY, tick_index, tick_time

#: Weight of a day relative to one a week later, and of other weekdays relative to the same one.
FADE, OTHER_WEEKDAYS = 0.9, 0.1


def day_end_projection(orders: DataFrame, spec, first: dt.date, last: dt.date) -> DataFrame:
    """For each branch with orders before `first`, each day to `last` and each hourly run: orders so far and at the day's end.

    A run uses only orders entered by then. The orders are read and aggregated once; one row for each branch then
    holds its counts by day and hour. A NULL branch is one.
    """
    scope = scope_filter(orders, spec.scope_regions, spec.order_type).where("io_ts IS NOT NULL").withColumn("day", F.to_date("io_ts"))
    scope = scope.where(F.col("day") <= F.lit(last))
    hours = scope.groupBy("branch", "day", tick_index(F.col("day"), F.col("io_ts")).alias("hour")).agg(F.count("*").alias("n"))
    days = F.collect_list(F.struct("day", "hour", "n")).alias("counts")
    branches = hours.groupBy("branch").agg(days, F.min("day").alias("opened")).where(F.col("opened") < F.lit(first))
    grid = branches.select("*", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("report_date"))
    total = lambda rows, value: F.aggregate(rows, F.lit(0.0), lambda done, x: done + value(x))
    earlier = F.filter("counts", lambda x: x["day"] < F.col("report_date"))
    age = lambda day: F.datediff("report_date", day)
    weight = lambda day: F.pow(F.lit(FADE), age(day) / 7) * F.when(age(day) % 7 == 0, 1.0).otherwise(OTHER_WEEKDAYS)
    calendar = F.sequence("opened", F.date_sub("report_date", 1))
    known = grid.select(
        "branch", "report_date", earlier.alias("earlier"), F.filter("counts", lambda x: x["day"] == F.col("report_date")).alias("today"),
        (total(earlier, lambda x: x["n"] * weight(x["day"])) / total(calendar, weight)).alias("usual"),
        F.size(calendar).alias("n_days"), total(earlier, lambda x: x["n"]).alias("n_orders"),
        total(F.map_values(F.aggregate(earlier, F.map_from_arrays(F.array().cast("array<date>"), F.array().cast("array<double>")), _add_day)), lambda n: n * n).alias("squares"))
    mean = F.col("n_orders") / F.col("n_days")
    # how steady a branch's days are: the spread of their counts beyond that of chance
    spread = F.greatest(F.col("squares") / F.col("n_days") - mean * mean - mean, mean * mean / 1000)
    ticks = known.withColumn("steady", mean * mean / spread).select("*", F.explode(F.sequence(F.lit(0), F.lit(N_HOURLY - 1))).alias("hour"))
    until = lambda rows: total(F.filter(rows, lambda x: x["hour"] <= F.col("hour")), lambda x: x["n"])
    shares = ticks.withColumns({"so_far": until(F.col("today")), "share": until(F.col("earlier")) / F.col("n_orders")})
    pace = (F.col("steady") + F.col("so_far")) / (F.col("steady") / F.col("usual") + F.col("share"))
    return shares.select(
        "report_date", tick_time(F.col("report_date"), F.col("hour")).alias("tick"), "branch", F.col("so_far").cast("long").alias("io_so_far"),
        (F.col("so_far") + (1 - F.col("share")) * pace).alias("io_projected"))


def _add_day(done: Column, x: Column) -> Column:
    """Adds an hour's orders to its day in a map of days."""
    so_far = F.coalesce(F.try_element_at(done, x["day"]), F.lit(0.0))
    return F.map_concat(F.map_filter(done, lambda day, _: day != x["day"]), F.create_map(x["day"], so_far + x["n"]))
