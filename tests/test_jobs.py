"""Jobs without reference SQL: bounds, laws and side effects."""

import datetime as dt
import os

from pyspark.sql import functions as F

from funnelkit.plans import jobs
from funnelkit.plans.run import scheduled_report_run
from funnelkit.sources import sinks
from funnelkit.spec import ReportSpec
from funnelkit.testing.compare import duckdb_rows, normalized


def test_distinct_services_within_bound(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    got = {(r["report_date"], r["branch"]): r["services"] for r in jobs.approx_distinct_services_job(spark, root).collect()}
    _, exact = duckdb_rows("""
        SELECT CAST(io_ts AS DATE), branch, count(DISTINCT service_id) FROM order_detail
        WHERE region IN ('EAST', 'EAST-ALT') AND order_type = 'NEW SALES' AND io_ts IS NOT NULL GROUP BY ALL""", root)
    assert len(got) == len(exact)
    for d, b, n in exact:
        assert abs(got[(d, b)] - n) <= 0.05 * n


def test_quantiles_within_rank_bound(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {r["branch"]: r for r in jobs.approx_lead_time_quantiles_job(spark, root).collect()}
    _, rows = duckdb_rows("""
        SELECT branch, list(epoch_us(ps_ts) - epoch_us(io_ts) ORDER BY epoch_us(ps_ts) - epoch_us(io_ts))
        FROM order_detail WHERE region IN ('EAST', 'EAST-ALT') AND order_type = 'NEW SALES'
          AND io_ts IS NOT NULL AND ps_ts IS NOT NULL AND ps_ts >= io_ts GROUP BY branch""", root)
    import math
    for branch, leads in rows:
        hours = [x / 3.6e9 for x in leads]
        n = len(hours)
        r = got[branch]
        assert r["n_orders"] == n
        for q, col in ((0.5, "p50_hours"), (0.9, "p90_hours")):
            target = math.ceil(q * n)
            slack = max(1, math.floor(0.01 * n))
            ranks = [i + 1 for i, h in enumerate(hours) if abs(h - r[col]) < 1e-9]
            assert ranks and min(abs(k - target) for k in ranks) <= slack


def test_multi_region_matches_single_region(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    multi = jobs.multi_region_area_reports_job(spark, root, day="2024-06-30")
    east = multi.where(F.col("region") == "EAST").drop("region")
    single = jobs.area_report_job(spark, root, day="2024-06-30")
    assert normalized([tuple(r) for r in east.collect()]) == normalized([tuple(r) for r in single.collect()])
    west = jobs.multi_region_area_reports_job(spark, root, day="2024-06-30").where(F.col("region") == "WEST").drop("region")
    west_single = jobs.area_report_job(spark, root, day="2024-06-30", spec=ReportSpec().for_region("WEST"))
    assert normalized([tuple(r) for r in west.collect()]) == normalized([tuple(r) for r in west_single.collect()])
    assert {r[0] for r in multi.select("region").distinct().collect()} == {"EAST", "WEST", "CENTRAL", "NORTH"}


def test_backfill_days_equal_single_day_reports(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    filled = jobs.report_backfill_job(spark, root, first="2024-06-28", last="2024-06-30", chunk_days=2)
    for d in ("2024-06-28", "2024-06-29", "2024-06-30"):
        one = jobs.area_report_job(spark, root, day=d)
        day_rows = filled.where(F.col("report_date") == d).drop("report_date").select(*one.columns)
        assert normalized([tuple(r) for r in day_rows.collect()]) == normalized([tuple(r) for r in one.collect()])
    before = filled.count()  # read now, as a new run replaces the stored days
    again = jobs.report_backfill_job(spark, root, first="2024-06-28", last="2024-06-30")
    assert again.count() == before


def test_scheduled_run_repeats_and_no_data(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    first = scheduled_report_run(spark, root, "2024-07-01 08:15:00").collect()
    second = scheduled_report_run(spark, root, "2024-07-01 08:15:00").collect()
    assert first == second and len(first) == 1
    row = first[0]
    assert (row["report_date"], row["period"], row["day_type"], row["closing"], row["status"]) == \
        (dt.date(2024, 6, 30), "202406", "weekend", True, "ok")
    export = jobs.orders_on_day_job(spark, root, day="2024-06-30").select("service_id").distinct().count()
    assert row["export_rows"] == export
    nobody = ReportSpec(scope_regions=("NOWHERE",), dimension_region="NOWHERE", total_label="NOWHERE")
    empty = scheduled_report_run(spark, root, "2024-07-01 08:15:00", nobody).first()
    assert (empty["status"], empty["export_rows"]) == ("no_data", 0)


def test_snapshot_replaces_and_keeps_header(spark, scratch):
    path = f"{scratch}/export"
    df = spark.createDataFrame([("1", "a")], "order_id string, name string")
    sinks.write_snapshot(df, path, "d20240101")
    sinks.write_snapshot(df.limit(0), path, "d20240102")
    latest = sinks.read_latest_snapshot(spark, path)
    assert latest.count() == 0 and latest.columns == ["order_id", "name"]
    folder = next(f"{path}/versions/{f}" for f in os.listdir(f"{path}/versions") if f.startswith("d20240102"))
    assert any(open(f"{folder}/{f}").read().startswith("order_id,name") for f in os.listdir(folder) if f.endswith(".csv"))
    sinks.write_snapshot(df, path, "d20240101")  # an earlier day exported last is the current one
    assert [tuple(r) for r in sinks.read_latest_snapshot(spark, path).collect()] == [("1", "a")]


def test_ingest_keeps_one_row_per_order_and_flags_backward(spark, data_dir):
    root = f"{data_dir}/odd"
    stored = jobs.order_fact_ingest_job(spark, root)
    n = stored.count()
    assert n == stored.select("order_id").distinct().count()
    assert n == spark.read.parquet(f"{root}/order_detail.parquet").select("order_id").distinct().count()
    again = jobs.order_fact_ingest_job(spark, root)
    assert again.count() == n


def test_attainment_history_days_equal_gated_day_levels(spark, data_dir):
    from funnelkit.operators.levels import target_gate
    from funnelkit.plans.reports import day_levels
    from funnelkit.sources.tables import Tables
    root = f"{data_dir}/sf0.01"
    t = Tables(spark, root)
    hist = jobs.attainment_history_job(spark, root, first="2024-06-29", last="2024-06-30")
    for d in ("2024-06-29", "2024-06-30"):
        one = target_gate(day_levels(t.orders, t.territory, t.targets, d))
        day_rows = hist.where(F.col("report_date") == d).drop("report_date").select(*one.columns)
        assert normalized([tuple(r) for r in day_rows.collect()]) == normalized([tuple(r) for r in one.collect()])


def test_backfill_over_stored_days_gives_every_day_once(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    partial = jobs.report_backfill_job(spark, root, first="2024-06-20", last="2024-06-22", chunk_days=1)
    n_partial = partial.count()
    full = jobs.report_backfill_job(spark, root, first="2024-06-20", last="2024-06-25", chunk_days=1)
    rows = full.collect()
    keys = [(r["report_date"], r["wok"]) for r in rows]
    assert len(keys) == len(set(keys))
    assert {r["report_date"] for r in rows} == {dt.date(2024, 6, d) for d in range(20, 26)}
    per_day = {}
    for r in rows:
        per_day[r["report_date"]] = per_day.get(r["report_date"], 0) + 1
    assert sum(per_day[dt.date(2024, 6, d)] for d in (20, 21, 22)) == n_partial
    one = jobs.area_report_job(spark, root, day="2024-06-24")
    day_rows = full.where(F.col("report_date") == "2024-06-24").drop("report_date").select(*one.columns)
    assert normalized([tuple(r) for r in day_rows.collect()]) == normalized([tuple(r) for r in one.collect()])


def test_ingest_fails_on_schema_mismatch(spark, data_dir, scratch):
    import pytest
    from funnelkit.sources.tables import SchemaMismatch
    orders = spark.read.parquet(f"{data_dir}/sf0.001/order_detail.parquet")
    orders.withColumn("order_id", F.col("order_id").cast("string")).write.parquet(f"{scratch}/order_detail.parquet")
    with pytest.raises(SchemaMismatch):
        jobs.order_fact_ingest_job(spark, scratch)


def test_load_side_outputs(spark, data_dir):
    from funnelkit.sources.storage import job_dir
    root = f"{data_dir}/odd"
    loaded = jobs.targets_load_job(spark, root)
    quarantine = spark.read.parquet(job_dir(spark, "targets_load", root, "quarantine"))
    assert quarantine.count() == loaded.where(~F.col("clean") | F.col("dup_key")).count() > 0
    territory = jobs.territory_load_job(spark, root)
    conflicts = spark.read.parquet(job_dir(spark, "territory_load", root, "conflicts"))
    flagged = {r["sto"] for r in territory.where(F.col("conflict")).select("sto").distinct().collect()}
    assert flagged == {r["sto"] for r in conflicts.collect()} and flagged


def test_failed_rewrite_keeps_the_previous_snapshot(spark, scratch):
    import pytest
    memo = "first line\nsecond, \"quoted\" line"
    df = spark.createDataFrame([("1", memo)], "order_id string, memo string")
    assert sinks.read_snapshot(spark, sinks.write_snapshot(df, scratch, "d1")).count() == 1
    with pytest.raises(Exception, match="stopped for the test"):
        sinks.write_snapshot(df.withColumn("memo", F.raise_error(F.lit("stopped for the test")).cast("string")), scratch, "d1")
    assert [tuple(r) for r in sinks.read_latest_snapshot(spark, scratch).collect()] == [("1", memo)]


def test_days_without_rows_are_emptied(spark, scratch):
    day = [dt.date(2024, 1, d) for d in (1, 2, 3)]
    frame = lambda rows: spark.createDataFrame(rows, "report_date date, n int")
    sinks.replace_days(frame([(d, 1) for d in day]), scratch, "report_date", day[0], day[2])
    sinks.replace_days(frame([(day[0], 2)]), scratch, "report_date", day[0], day[1])
    assert sorted(tuple(r) for r in spark.read.parquet(scratch).select("report_date", "n").collect()) == [(day[0], 2), (day[2], 1)]


def test_run_without_data_withdraws_earlier_outputs(spark, scratch, data_dir):
    from funnelkit.sources.storage import job_dir
    for name in ("order_detail", "territory_ref", "site_targets"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    assert scheduled_report_run(spark, scratch, "2024-07-01 08:15:00").first()["status"] == "ok"
    card = f"{job_dir(spark, 'scheduled_run', scratch, spec=ReportSpec())}/scorecard"
    assert spark.read.parquet(card).count() > 0
    for name in ("order_detail", "territory_ref"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").limit(0).write.mode("overwrite").parquet(f"{scratch}/{name}.parquet")
    spark.catalog.clearCache()
    assert scheduled_report_run(spark, scratch, "2024-07-01 08:15:00").first()["status"] == "no_data"
    assert spark.read.parquet(card).count() == 0


def test_changes_stay_applied_after_their_files_are_gone(spark, scratch, data_dir):
    for name in ("order_detail", "order_changes"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    before = sorted(map(str, jobs.order_changes_merge_job(spark, scratch).collect()))
    spark.read.parquet(f"{data_dir}/sf0.001/order_changes.parquet").limit(0).write.mode("overwrite").parquet(f"{scratch}/order_changes.parquet")
    assert sorted(map(str, jobs.order_changes_merge_job(spark, scratch).collect())) == before


def test_scorecard_history_days_equal_the_daily_scorecard(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    cards = jobs.scorecard_history_job(spark, root, first="2024-06-28", last="2024-06-30")
    one = jobs.scorecard_job(spark, root, day="2024-06-28")
    day = cards.where("report_date = '2024-06-28'").select(one.columns)
    assert sorted(map(tuple, day.collect()), key=lambda r: r[0]) == sorted(map(tuple, one.collect()), key=lambda r: r[0])


def test_month_to_date_adds_up_daily_reports(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    got = {(r["name"], r["milestone"], r["numerator"]): r for r in jobs.month_to_date_attainment_job(spark, root, "2024-06-03", "2024-06-03")
           .where("level = 'branch'").collect()}
    days = [{r["branch"]: r for r in jobs.branch_report_job(spark, root, day=f"2024-06-0{d}").collect()} for d in (1, 2, 3)]
    for branch in days[0]:
        row = got[branch, "io", "core"]
        assert row["mtd_actual"] == sum(d[branch]["io_core"] for d in days)
        assert row["mtd_target"] == sum(d[branch]["target_io"] or 0 for d in days)
        assert row["needed_per_day"] == max(row["month_target"] - row["mtd_actual"], 0) / 27


def test_conformed_orders_on_odd_spellings(spark):
    # made-up orders: a no-break space in the site, lower case, an ambiguous site, and a site the dimension lacks
    t = dt.datetime(2024, 1, 1)
    orders = spark.createDataFrame(
        [(i, site, "own", "area", region, kind, None, t, None, None) for i, site, region, kind in
         [(1, "ab\u00a0 c ", "east", "New  Sales"), (2, "two", "EAST-ALT", "NEW SALES"), (3, None, None, "NEW SALES"), (3, None, None, "NEW SALES")]],
        "order_id long, sto_co string, branch string, wok string, region string, order_type string, product_commercial_name string, "
        "io_ts timestamp_ntz, re_ts timestamp_ntz, ps_ts timestamp_ntz")
    dim = spark.createDataFrame([("AB C", "b1", "w1"), ("ab c", "B1 ", "W1"), ("AB C", None, "w9"), ("TWO", "b1", "w1"), ("two", "b2", "w1")],
                                "sto string, branch string, wok string")
    from funnelkit.operators.conform import conformed_orders
    got = {r["order_id"]: (r["site"], r["branch"], r["wok"], r["parent_source"], r["in_scope"]) for r in conformed_orders(orders, dim, ReportSpec()).collect()}
    assert got == {1: ("AB C", "B1", "W1", "dimension", True), 2: ("TWO", "OWN", "AREA", "order", True), 3: (None, "OWN", "AREA", "order", False)}
