"""The day-end projection: its columns, what it may know, and its error beside a plain projection."""

import datetime as dt
from collections import defaultdict

from pyspark.sql import functions as F

from funnelkit.operators.projection import day_end_projection
from funnelkit.plans import jobs
from funnelkit.sources.tables import scan_orders
from funnelkit.spec import DEFAULT_SPEC

FIRST, LAST = dt.date(2024, 6, 17), dt.date(2024, 6, 30)


def test_beats_scaling_up_the_day_so_far(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    rows = jobs.day_end_projection_job(spark, root).collect()
    times = defaultdict(list)
    for r in jobs.in_scope_orders_job(spark, root).join(scan_orders(spark, root).select("order_id", "branch").distinct(), "order_id").where("io_ts IS NOT NULL").collect():
        times[r.branch].append(r.io_ts)
    past = {b: [t.time() for t in ts if t.date() < FIRST] for b, ts in times.items()}
    assert len(rows) == sum(map(bool, past.values())) * 14 * 14
    error = plain = 0
    for r in rows:
        day = [t for t in times[r.branch] if t.date() == r.report_date]
        assert r.io_so_far == sum(t <= r.tick for t in day) <= r.io_projected
        share = sum(t <= r.tick.time() for t in past[r.branch]) / len(past[r.branch])
        error += abs(r.io_projected - len(day))
        plain += abs((r.io_so_far / share if share else 0) - len(day))
    assert error < 0.9 * plain, (error, plain)


def test_later_orders_change_nothing(spark, data_dir):
    orders = scan_orders(spark, f"{data_dir}/sf0.01")
    noon = dt.datetime(2024, 6, 20, 12, 15)
    at_noon = lambda df: sorted(map(tuple, day_end_projection(df, DEFAULT_SPEC, FIRST, LAST).where(F.col("tick") == F.lit(noon)).collect()), key=str)
    assert at_noon(orders) == at_noon(orders.where(F.col("io_ts") <= F.lit(noon)))
