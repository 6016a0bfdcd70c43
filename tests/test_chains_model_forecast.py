import datetime as dt

from pyspark.sql import functions as F

from funnelkit.operators.chains import order_chain_roots
from funnelkit.operators.forecast import io_day_forecast
from funnelkit.operators.model import auc, labelled_orders, ps_completion_model
from funnelkit.sources.tables import scan_orders
from funnelkit.spec import DEFAULT_SPEC


def brute_force_roots(links):
    out = {}
    for start in links:
        seen, node, depth = set(), start, 0
        while links.get(node) is not None and node not in seen:
            seen.add(node)
            node, depth = links[node], depth + 1
        out[start] = (None, None) if links.get(node) is not None else (node, depth)
    return out


def test_chain_roots_match_brute_force(spark):
    # made-up chains: 1<-2<-3<-4, a dangling link, a 2-cycle with a tail, a self loop, repeated rows
    rows = [(1, None), (2, 1), (3, 2), (4, 3), (5, 999), (6, 5), (7, 8), (8, 7), (9, 7), (10, 10), (4, 3)]
    df = spark.createDataFrame(rows, "order_id long, order_id_prev long")
    ids = {r[0] for r in rows}
    links = {o: (p if p in ids else None) for o, p in rows}
    got = {r["order_id"]: (r["root_id"], r["depth"]) for r in order_chain_roots(df).collect()}
    assert got == brute_force_roots(links)


def test_chain_roots_on_table(spark, data_dir):
    orders = scan_orders(spark, f"{data_dir}/sf0.01")
    pairs = orders.select("order_id", "order_id_prev").distinct().collect()
    ids = {r[0] for r in pairs}
    links = {r[0]: (r[1] if r[1] in ids else None) for r in pairs}
    got = {r["order_id"]: (r["root_id"], r["depth"]) for r in order_chain_roots(orders).collect()}
    assert got == brute_force_roots(links)


def test_completion_model_held_out_auc(spark, data_dir):
    orders = scan_orders(spark, f"{data_dir}/sf0.1")
    scored = ps_completion_model(orders, DEFAULT_SPEC, dt.date(2024, 6, 1), dt.date(2024, 6, 1), dt.date(2024, 6, 23))
    n = scored.count()
    assert n >= 1000
    assert scored.where((F.col("score") < 0) | (F.col("score") > 1)).count() == 0
    assert auc(scored, labelled_orders(orders, DEFAULT_SPEC)) >= 0.60


def test_forecast_beats_repeating_last_week(spark, data_dir):
    orders = scan_orders(spark, f"{data_dir}/sf0.1")
    cutoff = dt.date(2024, 6, 17)
    fc = io_day_forecast(orders, DEFAULT_SPEC, cutoff)
    scope = orders.where(F.col("region").isin("EAST", "EAST-ALT") & (F.col("order_type") == "NEW SALES")
                         & F.col("io_ts").isNotNull())
    daily = scope.groupBy("branch", F.to_date("io_ts").alias("d")).count().collect()
    counts = {(r["branch"], r["d"]): r["count"] for r in daily}
    rows = fc.collect()
    ours = naive = 0.0
    for r in rows:
        actual = counts.get((r["branch"], r["report_date"]), 0)
        last_week = r["report_date"] - dt.timedelta(days=7 * (1 + (r["report_date"] - cutoff).days // 7))
        ours += abs(r["forecast"] - actual)
        naive += abs(counts.get((r["branch"], last_week), 0) - actual)
    assert all(r["forecast"] >= 0 for r in rows)
    assert ours <= naive
