"""Roll site rows up to area or branch, gate targets, and total the region."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.functions.numbers import attainment, headline_ratio
from funnelkit.operators.targets import attach_territory_and_targets
from funnelkit.spec import COUNT_COLS, MILESTONES, PCT_COLS, TARGET_COLS

LEVEL_AREA = "wok"
LEVEL_BRANCH = "branch"


def exact_whole_sum(target: Column) -> Column:
    """Sum rounded half even to a whole number; added as decimals, so row order never tips a tie."""
    return F.bround(F.sum(target.cast("decimal(28,8)")), 0).cast("double")


def level_rollup(paired: DataFrame, level: str, part_cols: list[str]) -> DataFrame:
    """Sum paired site rows per level value (within each part).

    An area carries the smallest paired dimension branch. Target sums are
    rounded half even to whole numbers, all-NULL sums stay NULL, and attainment
    divides the core count by the rounded target.
    """
    keys = [*part_cols, level]
    aggs = []
    if level == LEVEL_AREA:
        aggs.append(F.min("_x_branch").alias("branch"))
    aggs += [F.sum(c).cast("long").alias(c) for c in COUNT_COLS]
    aggs += [exact_whole_sum(F.col(f"_t_{m}")).alias(f"target_{m}") for m in MILESTONES]
    rolled = paired.groupBy(*keys).agg(*aggs)
    pct = [attainment(F.col(f"{m}_core"), F.col(f"target_{m}")).alias(f"pct_{m}") for m in MILESTONES]
    return rolled.select("*", *pct)


def report_order(df: DataFrame, keys: list[str], part_cols: list[str]) -> DataFrame:
    """Number rows 1..n by `keys` ascending with NULLs first, within each part.

    The window runs on already aggregated rows (one per area or branch), so a
    part fits one task however large the order table is.
    """
    w = Window.partitionBy(*part_cols) if part_cols else Window.partitionBy()
    w = w.orderBy(*[F.col(k).asc_nulls_first() for k in keys])
    return df.withColumn("row_no", F.row_number().over(w))


def level_report(site_rows: DataFrame, dim: DataFrame, targets: DataFrame, level: str,
                 period: Column, day_type: Column, part_cols: list[str] | None = None) -> DataFrame:
    """Area (level 'wok') or branch report from zero-filled site rows.

    `site_rows` holds GROUP_KEYS, the nine counts and any `part_cols` (report
    date, region); `period` and `day_type` are Columns over it.
    """
    part_cols = list(part_cols or [])
    paired = attach_territory_and_targets(site_rows, dim, targets, period, day_type)
    rolled = level_rollup(paired, level, part_cols)
    if level == LEVEL_AREA:
        ordered = report_order(rolled, ["branch", "wok"], part_cols)
        head = ["branch", "wok"]
    else:
        ordered = report_order(rolled, ["branch"], part_cols)
        head = ["branch"]
    return ordered.select(*part_cols, "row_no", *head, *COUNT_COLS, *TARGET_COLS, *PCT_COLS)


def target_gate(df: DataFrame) -> DataFrame:
    """Unless both the IO and PS targets are positive, zero all targets and attainments.

    The RE target plays no part in the test. Counts pass unchanged and no
    target or attainment stays NULL.
    """
    ok = (F.coalesce(F.col("target_io"), F.lit(0.0)) > 0) & (F.coalesce(F.col("target_ps"), F.lit(0.0)) > 0)
    gated = set(TARGET_COLS + PCT_COLS)
    return df.select(*[
        F.when(ok, F.coalesce(F.col(c), F.lit(0.0))).otherwise(F.lit(0.0)).alias(c) if c in gated else F.col(c)
        for c in df.columns
    ])


def gated_levels(area: DataFrame, branch: DataFrame, part_cols: list[str] | None = None) -> DataFrame:
    """Area and branch rows in one frame, tagged by level and gated."""
    part_cols = list(part_cols or [])
    tail = ["row_no", *COUNT_COLS, *TARGET_COLS, *PCT_COLS]
    a = area.select(*part_cols, F.lit("area").alias("level"), F.col("wok").alias("name"), "branch", *tail)
    b = branch.select(*part_cols, F.lit("branch").alias("level"), F.col("branch").alias("name"), "branch", *tail)
    return target_gate(a.unionByName(b))


def region_total(gated_branch: DataFrame, part_cols: list[str] | None = None) -> DataFrame:
    """Nine counts and three targets summed over gated branch rows; 0 when there are none."""
    part_cols = list(part_cols or [])
    aggs = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in COUNT_COLS]
    aggs += [F.coalesce(F.sum(c), F.lit(0.0)).cast("double").alias(c) for c in TARGET_COLS]
    grouped = gated_branch.groupBy(*part_cols) if part_cols else gated_branch.groupBy()
    return grouped.agg(*aggs)


def headline_metrics(total: DataFrame, part_cols: list[str] | None = None) -> DataFrame:
    """All-product IO and PS attainment (1 place) and PS per IO (2 places), half up."""
    return total.select(
        *(part_cols or []), F.col("io").alias("total_io"), F.col("ps").alias("total_ps"), "target_io", "target_ps",
        headline_ratio(F.col("io"), F.col("target_io"), 1).alias("io_attainment"),
        headline_ratio(F.col("ps"), F.col("target_ps"), 1).alias("ps_attainment"),
        headline_ratio(F.col("ps"), F.col("io"), 2).alias("ps_per_io"),
    )


def both_levels(site_rows: DataFrame, dim: DataFrame, targets: DataFrame, period: Column,
                day_type: Column, part_cols: list[str] | None = None) -> DataFrame:
    """Area and branch rows of one day from a single aggregate, before the gate.

    Grouping sets (wok) and (branch) over the paired site rows give exactly
    the rows of the separate area and branch reports, tagged by level, with
    one pass over the site rows instead of two report pipelines.
    """
    part_cols = list(part_cols or [])
    paired = attach_territory_and_targets(site_rows, dim, targets, period, day_type)
    aggs = [F.min("_x_branch").alias("_area_branch")]
    aggs += [F.sum(c).cast("long").alias(c) for c in COUNT_COLS]
    aggs += [exact_whole_sum(F.col(f"_t_{m}")).alias(f"target_{m}") for m in MILESTONES]
    rolled = paired.groupingSets([[*part_cols, "wok"], [*part_cols, "branch"]], *part_cols, "wok", "branch").agg(
        *aggs, F.grouping("wok").alias("_is_branch"))
    is_branch = F.col("_is_branch") == 1
    tagged = rolled.select(*part_cols,
        F.when(is_branch, F.lit("branch")).otherwise(F.lit("area")).alias("level"),
        F.when(is_branch, F.col("branch")).otherwise(F.col("wok")).alias("name"),
        F.when(is_branch, F.col("branch")).otherwise(F.col("_area_branch")).alias("branch"),
        *COUNT_COLS, *TARGET_COLS,
        *[attainment(F.col(f"{m}_core"), F.col(f"target_{m}")).alias(f"pct_{m}") for m in MILESTONES])
    w = Window.partitionBy(*part_cols, "level").orderBy(F.col("branch").asc_nulls_first(),
                                                         F.col("name").asc_nulls_first())
    return tagged.select(*part_cols, "level", "name", "branch", F.row_number().over(w).alias("row_no"),
                         *COUNT_COLS, *TARGET_COLS, *PCT_COLS)
