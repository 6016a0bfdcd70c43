"""Physical plans: filters reach the scan, small tables broadcast, nothing runs in Python."""

import contextlib
import io

from funnelkit.plans import jobs


def _plan(df):
    df.collect()
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_area_report_plan(spark, data_dir):
    plan = _plan(jobs.area_report_job(spark, f"{data_dir}/sf0.01", day="2024-06-30"))
    assert "PushedFilters: [IsNotNull(order_type), In(region, [EAST,EAST-ALT]), EqualTo(order_type,NEW SALES)]" in plan
    assert "BroadcastHashJoin" in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_day_rows_pushed_to_scan(spark, data_dir):
    plan = _plan(jobs.orders_on_day_job(spark, f"{data_dir}/sf0.01", day="2024-06-30"))
    assert "GreaterThanOrEqual(io_ts,2024-06-30T00:00)" in plan and "LessThan(io_ts,2024-07-01T00:00)" in plan, plan


def test_history_reads_orders_once(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    from funnelkit.plans.reports import roster_and_daily_aggregate
    from funnelkit.sources.tables import scan_orders
    assert _plan(roster_and_daily_aggregate(scan_orders(spark, root))).count("Location: InMemoryFileIndex") == 1
    history = _plan(jobs.attainment_history_job(spark, root, "2024-06-01", "2024-06-30"))
    assert "order_detail" not in history


def test_no_python_in_reports(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    for job in (jobs.scorecard_job, jobs.leaderboards_job, jobs.digest_job, jobs.latest_order_per_service_job,
                jobs.intraday_snapshots_job, jobs.fact_dimension_mismatch_job, jobs.key_variant_audit_job):
        plan = _plan(job(spark, root))
        assert "EvalPython" not in plan and "PythonUDF" not in plan, job.__name__
