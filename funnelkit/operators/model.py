"""Chance that a new-sales order reaches PS within 7 days of IO.

A smoothed target-encoding model: for each feature known at IO time (site,
hour of IO, order channel) the training orders give a completion rate per
value, shrunk toward the overall rate; a score adds the features' log-odds
and maps the sum back to a probability. Training is a handful of group-by
aggregates and scoring is joins with those small rate tables, so both scale
with the cluster and stay in the JVM.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelkit.functions.classes import strip_key
from funnelkit.operators.funnel import scope_filter

HORIZON_DAYS = 7
# Pseudo-count that shrinks a value's rate toward the overall rate.
SMOOTHING = 20.0


def io_time_features(orders: DataFrame) -> dict[str, Column]:
    """Features known when the order is entered; later milestones and outcomes are never used."""
    return {
        "site": F.coalesce(strip_key(F.col("sto_co")), F.lit("")),
        "io_hour": F.hour("io_ts").cast("string"),
        "channel": F.coalesce(F.col("order_channel"), F.lit("")),
    }


def labelled_orders(orders: DataFrame, spec) -> DataFrame:
    """One row per scope order with an IO time, its features and whether PS came within 7 days."""
    scope = scope_filter(orders, spec.scope_regions, spec.order_type).where(F.col("io_ts").isNotNull())
    scope = scope.dropDuplicates(["order_id"])
    feats = io_time_features(scope)
    gap = F.timestamp_diff("MICROSECOND", F.col("io_ts"), F.col("ps_ts"))
    label = (F.col("ps_ts").isNotNull() & (gap >= 0) & (gap <= HORIZON_DAYS * 86_400_000_000)).cast("double")
    return scope.select("order_id", "io_ts", *[c.alias(k) for k, c in feats.items()], label.alias("label"))


def _logit(p: Column) -> Column:
    return F.log(p / (F.lit(1.0) - p))


def fit_rates(train: DataFrame, features: list[str]) -> tuple[DataFrame, Column]:
    """Per (feature, value) smoothed log-odds offsets, and the overall log-odds as a scalar Column."""
    overall = train.select((F.coalesce(F.sum("label"), F.lit(0.0)) + 1) / (F.count("label") + 2)).scalar()  # never 0 or 1
    stacked = train.select("label", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in features])).alias("kv")
    ).select("label", "kv.*")
    rates = stacked.groupBy("feature", "value").agg(F.sum("label").alias("hits"), F.count(F.lit(1)).alias("n"))
    shrunk = (F.col("hits") + F.lit(SMOOTHING) * overall) / (F.col("n") + F.lit(SMOOTHING))
    return rates.select("feature", "value", (_logit(shrunk) - _logit(overall)).alias("offset")), _logit(overall)


def score_orders(rows: DataFrame, rates: DataFrame, base: Column, features: list[str]) -> DataFrame:
    """Probability per order: base log-odds plus every known feature value's offset."""
    stacked = rows.select("order_id", F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).alias("value")) for f in features])).alias("kv")
    ).select("order_id", "kv.*")
    offsets = stacked.join(rates, ["feature", "value"], "left").groupBy("order_id").agg(
        F.sum(F.coalesce(F.col("offset"), F.lit(0.0))).alias("z"))
    return offsets.select("order_id", (F.lit(1.0) / (F.lit(1.0) + F.exp(-(base + F.col("z"))))).alias("score"))


def ps_completion_model(orders: DataFrame, spec, train_before: dt.date, score_from: dt.date,
                        score_to: dt.date) -> DataFrame:
    """Train on orders with IO before `train_before`; score IO days in [score_from, score_to]."""
    rows = labelled_orders(orders, spec)
    features = list(io_time_features(orders).keys())
    start = F.lit(f"{train_before.isoformat()} 00:00:00").cast("timestamp_ntz")
    train = rows.where(F.col("io_ts") < start)
    rates, base = fit_rates(train, features)
    lo = F.lit(f"{score_from.isoformat()} 00:00:00").cast("timestamp_ntz")
    hi = F.lit(f"{(score_to + dt.timedelta(days=1)).isoformat()} 00:00:00").cast("timestamp_ntz")
    scored = rows.where((F.col("io_ts") >= lo) & (F.col("io_ts") < hi))
    return score_orders(scored, rates, base, features)


def auc(scored: DataFrame, labels: DataFrame) -> float:
    """Area under the ROC curve of score against label, by the rank-sum formula, in Spark."""
    from pyspark.sql import Window
    j = scored.join(labels.select("order_id", "label"), "order_id")
    ranked = j.withColumn("r", F.avg(F.row_number().over(Window.orderBy("score"))).over(
        Window.partitionBy("score")))
    row = ranked.agg(F.sum(F.when(F.col("label") == 1, F.col("r"))).alias("rs"),
                     F.sum("label").alias("p"), F.count(F.lit(1)).alias("n")).first()
    p, n = row["p"], row["n"] - row["p"]
    return (row["rs"] - p * (p + 1) / 2) / (p * n)
