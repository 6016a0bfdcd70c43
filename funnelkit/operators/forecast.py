"""Daily new-sales IO forecast per branch from the history before a cutoff.

The forecast for a day is the branch's weighted mean IO count on the same weekday over its whole
history, days without orders counted as zero. Each week back weighs a little less, which removes
most of the day-to-day noise that a repeat of last week carries and still follows a trend.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.operators.funnel import scope_filter

#: Weight of a week relative to the one after it.
FADE = 0.85
HORIZON_DAYS = 14


def io_day_forecast(orders: DataFrame, spec, cutoff: dt.date, horizon_days: int = HORIZON_DAYS,
                    fade: float = FADE) -> DataFrame:
    scope = scope_filter(orders, spec.scope_regions, spec.order_type).where(F.col("io_ts").isNotNull())
    before = scope.where(F.col("io_ts") < F.lit(f"{cutoff.isoformat()} 00:00:00").cast("timestamp_ntz"))
    weeks_back = F.floor((F.datediff(F.lit(cutoff), F.to_date("io_ts")) - 1) / 7)
    weekly = before.groupBy("branch", F.dayofweek("io_ts").alias("weekday"), weeks_back.alias("back")).agg(
        F.count(F.lit(1)).alias("n"))
    per_weekday = weekly.groupBy("branch", "weekday").agg(F.sum(F.col("n") * F.pow(F.lit(fade), "back")).alias("total"))
    branches = weekly.groupBy("branch").agg(
        ((1 - F.pow(F.lit(fade), F.max("back") + 1)) / (1 - fade)).alias("weights"))
    last = cutoff + dt.timedelta(days=horizon_days - 1)
    grid = branches.select("branch", "weights", F.explode(F.sequence(F.lit(cutoff), F.lit(last))).alias("report_date"))
    grid = grid.withColumn("weekday", F.dayofweek("report_date"))
    keyed = per_weekday.select(F.col("branch").alias("_b"), F.col("weekday").alias("_w"), "total")
    joined = grid.join(keyed, grid.branch.eqNullSafe(keyed._b) & (grid.weekday == keyed._w), "left")
    return joined.select("report_date", "branch", F.coalesce(F.col("total") / F.col("weights"), F.lit(0.0)).alias("forecast"))
