"""Territory pairing and daily targets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.functions.numbers import lenient_double


def distinct_territory(dim: DataFrame) -> DataFrame:
    """Distinct (branch, wok, sto) over all regions: the parents a site can be paired with."""
    return dim.select("branch", "wok", "sto").distinct()


def parsed_targets(targets: DataFrame) -> DataFrame:
    """Target rows with the three daily targets read leniently from text."""
    return targets.select(
        "territory", "periode", "flag_days",
        *[lenient_double(f"target_{m}").alias(f"target_{m}") for m in ("io", "re", "ps")],
    )


def site_target_lookup(dim: DataFrame, targets: DataFrame, period: str, day_type: str) -> DataFrame:
    """Each distinct dimension site with every target row of its month and day type.

    Sites without a target row keep one row of NULL targets; a key listed twice
    gives two rows.
    """
    t = (parsed_targets(targets)
         .where((F.col("periode") == period) & (F.col("flag_days") == day_type))
         .drop("periode", "flag_days"))
    sites = distinct_territory(dim)
    return (sites.join(t, sites.sto == t.territory, "left")
            .select("branch", "wok", "sto", "target_io", "target_re", "target_ps"))


def attach_territory_and_targets(site_rows: DataFrame, dim: DataFrame, targets: DataFrame,
                                 period: Column, day_type: Column) -> DataFrame:
    """Pair site rows with dimension parents and with their targets for a period and day type.

    `period` and `day_type` are Columns over `site_rows`, so one job can serve
    many report days. Both joins are left joins: a site missing from the
    dimension keeps its counts and gets no target; a site with two parents or
    two target rows repeats its counts, as plain join semantics do.
    """
    pairs = distinct_territory(dim).select(
        F.col("sto").alias("_x_sto"), F.col("branch").alias("_x_branch"), F.col("wok").alias("_x_wok"))
    t = parsed_targets(targets).select(
        F.col("territory").alias("_t_site"), F.col("periode").alias("_t_period"),
        F.col("flag_days").alias("_t_day_type"),
        *[F.col(f"target_{m}").alias(f"_t_{m}") for m in ("io", "re", "ps")])
    rows = site_rows.withColumn("_period", period).withColumn("_day_type", day_type)
    with_dim = rows.join(pairs, rows.sto_co == pairs._x_sto, "left")
    cond = ((with_dim._x_sto == t._t_site) & (with_dim._period == t._t_period)
            & (with_dim._day_type == t._t_day_type))
    return with_dim.join(t, cond, "left")
