"""Consistency checks a run must pass before it publishes anything."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelkit.functions.clock import on_day
from funnelkit.operators.funnel import (
    dimension_sites, idle_sites, milestone_counts, scope_filter, zero_fill_from_counts,
)
from funnelkit.plans.reports import day_levels, split_levels
from funnelkit.sources.storage import shared_dir
from funnelkit.spec import COUNT_COLS, GROUP_KEYS, MILESTONE_TS, MILESTONES


class ConsistencyError(RuntimeError):
    """A report failed a consistency check; the run must not publish."""


def _check(frame: DataFrame, name: str, passed, detail) -> DataFrame:
    return frame.select(F.lit(name).alias("check_name"), passed.alias("passed"), detail.alias("detail"))


def consistency_checks(orders: DataFrame, dim: DataFrame, targets: DataFrame, day: dt.date, spec,
                       counts: DataFrame | None = None, levels: DataFrame | None = None) -> DataFrame:
    """One row per check with passed true or false and a short detail text.

    area_branch_counts: the nine count sums agree between area and branch reports.
    site_scope_counts: io, re, ps sums of site counts equal the scope rows with that time on the day.
    class_bound: core + alt never exceeds the total on any area row.
    idle_sites_zero: every idle site is in the zero-filled site rows with zero counts.

    The orders are read once for the site counts, from which both levels are built, and once more for the
    independent counts. A run that already holds the day's site counts and level rows passes them in.
    """
    scope = scope_filter(orders, spec.scope_regions, spec.order_type)
    if counts is None:
        shared_dir(orders.sparkSession)
        counts = milestone_counts(scope, day, spec.alt_patterns).checkpoint()
    area, branch = split_levels(levels if levels is not None else day_levels(orders, dim, targets, day, spec, counts))

    sums = area.select(F.lit("area").alias("src"), *COUNT_COLS).unionByName(
        branch.select(F.lit("branch").alias("src"), *COUNT_COLS)).groupBy().agg(
        *[F.coalesce(F.sum(F.when(F.col("src") == s, F.col(c))), F.lit(0)).alias(f"{s}_{c}")
          for s in ("area", "branch") for c in COUNT_COLS])
    same = [F.col(f"area_{c}") == F.col(f"branch_{c}") for c in COUNT_COLS]
    c1 = _check(sums, "area_branch_counts", _all(same),
                F.concat_ws(",", *[F.concat(F.lit(f"{c}="), F.col(f"area_{c}"), F.lit("/"), F.col(f"branch_{c}"))
                                   for c in COUNT_COLS]))

    direct = scope.where(F.greatest(*[F.coalesce(on_day(MILESTONE_TS[m], day), F.lit(False)) for m in MILESTONES])).select(*[on_day(MILESTONE_TS[m], day).alias(m) for m in MILESTONES])
    stacked = counts.select(F.lit("site").alias("src"), *[F.col(m).alias(m) for m in MILESTONES]).unionByName(
        direct.select(F.lit("scope").alias("src"), *[F.col(m).cast("long").alias(m) for m in MILESTONES]))
    per = stacked.groupBy().agg(*[F.coalesce(F.sum(F.when(F.col("src") == s, F.col(m))), F.lit(0)).alias(f"{s}_{m}")
                                  for s in ("site", "scope") for m in MILESTONES])
    c2 = _check(per, "site_scope_counts", _all([F.col(f"site_{m}") == F.col(f"scope_{m}") for m in MILESTONES]),
                F.concat_ws(",", *[F.concat(F.lit(f"{m}="), F.col(f"site_{m}"), F.lit("/"), F.col(f"scope_{m}"))
                                   for m in MILESTONES]))

    bad = F.lit(False)
    for m in MILESTONES:
        bad = bad | (F.col(f"{m}_core") + F.col(f"{m}_alt") > F.col(m))
    viol = area.groupBy().agg(F.count(F.when(bad, 1)).alias("n"))
    c3 = _check(viol, "class_bound", F.col("n") == 0, F.concat(F.lit("violating rows="), F.col("n")))

    filled = zero_fill_from_counts(counts, dimension_sites(dim, spec.dimension_region))
    idle = idle_sites(dim, counts, spec.dimension_region)
    zero = F.lit(True)
    for c in COUNT_COLS:
        zero = zero & (F.col(c) == 0)
    f = filled.where(zero).select(*[F.col(k).alias(f"_f_{k}") for k in GROUP_KEYS], F.lit(True).alias("_hit"))
    cond = (idle.branch.eqNullSafe(f._f_branch) & idle.wok.eqNullSafe(f._f_wok) & idle.sto.eqNullSafe(f._f_sto_co))
    missing = idle.join(f, cond, "left").groupBy().agg(F.count(F.when(F.col("_hit").isNull(), 1)).alias("n"))
    c4 = _check(missing, "idle_sites_zero", F.col("n") == 0, F.concat(F.lit("idle sites missing="), F.col("n")))
    return c1.unionByName(c2).unionByName(c3).unionByName(c4)


def _all(conds):
    out = conds[0]
    for c in conds[1:]:
        out = out & c
    return out


def require_passed(checks: DataFrame) -> None:
    """Raise ConsistencyError when any check failed (a bounded four-row result)."""
    failed = [r for r in checks.collect() if not r["passed"]]
    if failed:
        raise ConsistencyError("; ".join(f"{r['check_name']}: {r['detail']}" for r in failed))
