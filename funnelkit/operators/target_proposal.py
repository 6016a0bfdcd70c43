"""Daily site targets for a coming month, proposed from what each site reached per day before it.

A site's figure is its mean per day of the same type over all history, where each month back weighs less.
Single months are noisy at small sites, so this is closer to the next month than the last one alone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.functions.classes import CORE, product_class
from funnelkit.functions.clock import WEEKDAYS, WEEKEND, day_start, day_type
from funnelkit.operators.funnel import scope_filter
from funnelkit.spec import MILESTONE_TS, MILESTONES

#: Weight of a month relative to the one after it.
FADE = 0.9


def _weight(day, month: dt.date, fade: float):
    return F.pow(F.lit(fade), F.months_between(F.lit(month), F.trunc(day, "month")) - 1)


def target_proposal(orders: DataFrame, dim: DataFrame, month: dt.date, spec, fade: float = FADE) -> DataFrame:
    """A row in the form of the targets table for every region site and day type; core orders before `month` count.

    A site without any orders gets 0. Targets are numbers, not text. History starts with the first day on which
    any site reached a milestone, and days without orders count as zero.
    """
    scope = scope_filter(orders, spec.scope_regions, spec.order_type).where(product_class("product_commercial_name", spec.alt_patterns) == CORE)
    times = F.array(*[F.struct(F.lit(m).alias("milestone"), F.col(MILESTONE_TS[m]).alias("at")) for m in MILESTONES])
    reached = (scope.select("order_id", "sto_co", *MILESTONE_TS.values()).dropDuplicates(["order_id"])
               .select("sto_co", F.inline(times)).where(F.col("at") < day_start(month)).withColumn("day", F.to_date("at")))
    weighed = lambda m: F.sum(F.when(F.col("milestone") == m, _weight(F.col("day"), month, fade)))
    sites = reached.groupBy("sto_co", day_type("day").alias("flag_days")).agg(*[weighed(m).alias(f"_{m}") for m in MILESTONES], F.min("day").alias("_first"))
    sites = sites.where("sto_co IS NOT NULL")
    days = sites.agg(F.min("_first").alias("_first")).select(F.explode(F.sequence("_first", F.lit(month - dt.timedelta(days=1)))).alias("day"))
    spread = days.groupBy(day_type("day").alias("flag_days")).agg(F.sum(_weight(F.col("day"), month, fade)).alias("_days"))
    rows = dim.where(F.col("regional") == spec.dimension_region).where("sto IS NOT NULL").select(F.col("sto").alias("sto_co")).distinct().select(
        "sto_co", F.explode(F.array(F.lit(WEEKDAYS), F.lit(WEEKEND))).alias("flag_days"))
    return rows.join(sites, ["sto_co", "flag_days"], "left").join(spread, "flag_days", "left").select(
        F.col("sto_co").alias("territory"), F.lit(month.strftime("%Y%m")).alias("periode"), "flag_days",
        *[F.coalesce(F.col(f"_{m}") / F.col("_days"), F.lit(0.0)).alias(f"target_{m}") for m in MILESTONES])
