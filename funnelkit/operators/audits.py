"""Data-quality audits and loads: keys, territory, targets and the change feed.

Each audit aggregates first (distinct keys, counts) and only then joins, so
the joins run on small, aggregated frames however large the inputs are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from funnelkit.functions.classes import normalize_key, strip_key
from funnelkit.functions.numbers import is_clean_number, lenient_double

KEY_COLUMNS = ["region", "order_type", "sto_co", "product_commercial_name"]


def fact_dimension_mismatch(orders: DataFrame, dim: DataFrame) -> DataFrame:
    """Order-table site keys the dimension lacks ('missing') or places elsewhere ('parent_differs')."""
    triples = orders.groupBy("sto_co", "branch", "wok").agg(F.count(F.lit(1)).alias("n_rows"))
    known_sites = dim.select(F.col("sto").alias("_site")).distinct().withColumn("_known", F.lit(True))
    dim_triples = dim.select(F.col("sto").alias("_d_sto"), F.col("branch").alias("_d_branch"),
                             F.col("wok").alias("_d_wok")).distinct().withColumn("_exact", F.lit(True))
    near = dim.select(strip_key(F.col("sto")).alias("_near")).distinct().withColumn("_near_hit", F.lit(True))
    t = triples.join(known_sites, triples.sto_co == known_sites._site, "left")
    t = t.join(dim_triples, t.sto_co.eqNullSafe(dim_triples._d_sto) & t.branch.eqNullSafe(dim_triples._d_branch)
               & t.wok.eqNullSafe(dim_triples._d_wok), "left")
    t = t.join(near, strip_key(t.sto_co) == near._near, "left")
    issue = (F.when(F.col("_known").isNull(), F.lit("missing"))
             .when(F.col("_exact").isNull(), F.lit("parent_differs")))
    return t.select("sto_co", "branch", "wok", issue.alias("issue"),
                    F.coalesce(F.col("_near_hit"), F.lit(False)).alias("near_match"), "n_rows") \
        .where(F.col("issue").isNotNull())


def key_variant_audit(orders: DataFrame, columns=KEY_COLUMNS) -> DataFrame:
    """Stored key values that differ from another stored value only by case or white space."""
    stacked = orders.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("stored_value")) for c in columns
    ])).alias("k")).select("k.*").where(F.col("stored_value").isNotNull())
    values = stacked.groupBy("column_name", "stored_value").agg(F.count(F.lit(1)).alias("n_rows"))
    values = values.withColumn("norm_value", normalize_key(F.col("stored_value")))
    w = Window.partitionBy("column_name", "norm_value")
    return (values.withColumn("_variants", F.count(F.lit(1)).over(w)).where(F.col("_variants") >= 2)
            .select("column_name", "norm_value", "stored_value", "n_rows"))


def target_coverage_gaps(dim: DataFrame, targets: DataFrame, region: str, period: str, day_type: str) -> DataFrame:
    """Region sites with no target row, or more than one, for a month and day type."""
    sites = dim.where(F.col("regional") == region).select("sto").distinct()
    n = (targets.where((F.col("periode") == period) & (F.col("flag_days") == day_type))
         .groupBy("territory").agg(F.count(F.lit(1)).alias("n_targets")))
    joined = sites.join(n, sites.sto == n.territory, "left").select(
        "sto", F.coalesce(F.col("n_targets"), F.lit(0)).cast("long").alias("n_targets"))
    return joined.where(F.col("n_targets") != 1).select(
        "sto", "n_targets", F.when(F.col("n_targets") == 0, F.lit("none")).otherwise(F.lit("duplicate")).alias("gap"))


def territory_conflicts(dim: DataFrame) -> DataFrame:
    """Sites listed under more than one distinct (branch, wok) pair."""
    pairs = dim.select("sto", "branch", "wok").distinct()
    return pairs.groupBy("sto").agg(F.count(F.lit(1)).alias("n_parents")).where(F.col("n_parents") > 1)


def territory_load(dim: DataFrame) -> DataFrame:
    """Distinct dimension rows, each flagged when its site has more than one parent pair."""
    rows = dim.select("regional", "branch", "wok", "sto").distinct()
    conflicts = territory_conflicts(dim).select(F.col("sto").alias("_c_sto"), F.lit(True).alias("_c"))
    joined = rows.join(conflicts, rows.sto.eqNullSafe(conflicts._c_sto), "left")
    return joined.select("regional", "branch", "wok", "sto",
                         F.coalesce(F.col("_c"), F.lit(False)).alias("conflict"))


def targets_load(targets: DataFrame) -> DataFrame:
    """Every target row with lenient numbers, a clean flag and a duplicate-key flag."""
    w = Window.partitionBy("territory", "periode", "flag_days")
    clean = is_clean_number("target_io") & is_clean_number("target_re") & is_clean_number("target_ps")
    return targets.select(
        "territory", "periode", "flag_days",
        *[lenient_double(f"target_{m}").alias(f"target_{m}") for m in ("io", "re", "ps")],
        clean.alias("clean"), (F.count(F.lit(1)).over(w) > 1).alias("dup_key"))


def quarantined_targets(loaded: DataFrame) -> DataFrame:
    """Target rows to review: not clean, or sharing their key with another row."""
    return loaded.where(~F.col("clean") | F.col("dup_key"))


CHANGE_CONTENT = ["sto_co", "branch", "wok", "region", "order_type", "service_id",
                  "product_commercial_name", "io_ts", "re_ts", "ps_ts", "order_status", "process_state"]


def change_tie_audit(changes: DataFrame) -> DataFrame:
    """(order_id, last_update) pairs held by several changes with different content."""
    distinct = changes.dropDuplicates(["change_id"])
    grouped = distinct.groupBy("order_id", "last_update").agg(
        F.countDistinct("change_id").alias("n_changes"),
        F.countDistinct(F.struct(*CHANGE_CONTENT)).alias("_contents"),
        F.max("change_id").alias("winner_change_id"))
    return grouped.where((F.col("n_changes") >= 2) & (F.col("_contents") >= 2)).select(
        "order_id", "last_update", "n_changes", "winner_change_id")


def milestone_event_reconcile(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Milestones the event stream and the order table disagree on, per order and milestone."""
    fact = orders.select("order_id", "io_ts", "re_ts", "ps_ts").dropDuplicates(["order_id"]).select(
        "order_id", F.explode(F.array(*[
            F.struct(F.lit(m.upper()).alias("milestone"), F.col(f"{m}_ts").alias("fact_ts"))
            for m in ("io", "re", "ps")])).alias("f")).select("order_id", "f.*").where(F.col("fact_ts").isNotNull())
    ev = (events.dropDuplicates(["event_id"]).where(F.col("milestone").isin("IO", "RE", "PS"))
          .groupBy("order_id", "milestone").agg(F.min("event_ts").alias("event_ts")))
    joined = fact.join(ev, ["order_id", "milestone"], "full")
    status = (F.when(F.col("event_ts").isNull(), F.lit("no_event"))
              .when(F.col("fact_ts").isNull(), F.lit("no_fact"))
              .when(F.col("fact_ts") != F.col("event_ts"), F.lit("time_differs")))
    return joined.select("order_id", "milestone", "fact_ts", "event_ts", status.alias("status")).where(
        F.col("status").isNotNull())
