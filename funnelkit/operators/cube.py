"""Monthly milestone counts at every level of detail, for drill-down from any total."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.functions.classes import product_class
from funnelkit.operators.funnel import scope_filter
from funnelkit.spec import GROUP_KEYS, MILESTONE_TS, MILESTONES

#: Territory columns kept at each level.
LEVELS = {"region": [], "branch": ["branch"], "area": ["branch", "wok"], "site": GROUP_KEYS}
SPLITS = {"by_class": "product_class", "by_channel": "order_channel", "by_segment": "segmentation"}


def funnel_cube(orders: DataFrame, spec) -> DataFrame:
    """Counts per month for every territory level, split or not by product class, channel and segment.

    Milestones count in the month they fall in, by order row. Orders are first counted in full detail; only
    those counts are spread over the 32 combinations, so the orders are shuffled once. A column that a
    combination does not keep is NULL, and so is a missing value, which forms a group of its own.
    """
    scope = scope_filter(orders, spec.scope_regions, spec.order_type).withColumn("product_class", product_class("product_commercial_name", spec.alt_patterns))
    keys = [*GROUP_KEYS, *SPLITS.values()]
    reached = F.array(*[F.struct(F.date_format(MILESTONE_TS[m], "yyyyMM").alias("period"), *[F.lit(int(m == x)).alias(x) for x in MILESTONES]) for m in MILESTONES])
    sums = [F.sum(m).cast("long").alias(m) for m in MILESTONES]
    detail = scope.select(*keys, F.inline(reached)).where(F.col("period").isNotNull()).groupBy("period", *keys).agg(*sums)
    sets = [["period", *kept, *(c for c, used in zip(SPLITS.values(), flags) if used)]
            for kept in LEVELS.values() for flags in product((False, True), repeat=len(SPLITS))]
    kept = {c: F.grouping(c) == 0 for c in keys}
    level = F.when(kept["sto_co"], "site").when(kept["wok"], "area").when(kept["branch"], "branch").otherwise("region")
    cube = detail.groupingSets([[F.col(c) for c in s] for s in sets], "period", *keys).agg(
        *sums, level.alias("level"), *[kept[c].alias(flag) for flag, c in SPLITS.items()])
    return cube.select("period", "level", *SPLITS, *keys, *MILESTONES)
