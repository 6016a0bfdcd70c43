"""Streams fed in several arrival-ordered files, with a stop and restart, equal the batch results."""

import os

from pyspark.sql import functions as F

from funnelkit.sources.tables import scan_milestones
from funnelkit.spec import DEFAULT_SPEC
from funnelkit.streaming import events as ev_ops
from funnelkit.streaming import pipelines
from funnelkit.testing.compare import normalized


def _split_by_arrival(spark, src_root, dest_root, parts):
    """Write the events as `parts` files in arrival order (file k holds the k-th slice of arrivals)."""
    ev = scan_milestones(spark, src_root).toPandas().sort_values(["ingest_ts", "event_id"], kind="stable")
    for name in ("territory_ref", "site_targets"):
        spark.read.parquet(f"{src_root}/{name}.parquet").write.parquet(f"{dest_root}/{name}.parquet")
    folder = f"{dest_root}/order_milestones.parquet"
    os.makedirs(folder)
    size = -(-len(ev) // parts)
    files = []
    for k in range(parts):
        path = f"{folder}/part-{k:03d}.parquet"
        ev.iloc[k * size:(k + 1) * size].to_parquet(path, index=False, coerce_timestamps="us")
        files.append(path)
    return folder, files


def _rows(df, cols):
    return normalized([tuple(r[c] for c in cols) for r in df.collect()])


def test_day_closing_in_batches_equals_batch(spark, data_dir, scratch):
    src = f"{data_dir}/sf0.001"
    folder, files = _split_by_arrival(spark, src, scratch, 4)
    hidden = files[2:]
    for f in hidden:
        os.rename(f, f + ".hold")
    paths = pipelines.run_day_closing(spark, scratch, DEFAULT_SPEC, max_files_per_trigger=1)
    for f in hidden:
        os.rename(f + ".hold", f)
    paths = pipelines.run_day_closing(spark, scratch, DEFAULT_SPEC, max_files_per_trigger=1)
    cols = ["report_date", "branch", "wok", "sto_co", "io", "re", "ps", "io_core", "re_core", "ps_core",
            "io_alt", "re_alt", "ps_alt"]
    streamed = pipelines.read_stored(spark, paths["closed"], pipelines.STORED_COUNTS)
    expected = ev_ops.day_closing_batch(scan_milestones(spark, src), DEFAULT_SPEC)
    assert _rows(streamed, cols) == _rows(expected, cols)
    late = ev_ops.late_event_summary(pipelines.read_stored(spark, paths["late"], pipelines.STORED_EVENTS),
                                     DEFAULT_SPEC)
    marked = ev_ops.mark_late(scan_milestones(spark, src).dropDuplicates(["event_id"]), DEFAULT_SPEC.grace_minutes)
    expected_late = ev_ops.late_event_summary(marked.where(F.col("late")), DEFAULT_SPEC)
    assert _rows(late, late.columns) == _rows(expected_late, late.columns)


def test_live_counts_in_batches_equal_batch(spark, data_dir, scratch):
    src = f"{data_dir}/sf0.001"
    _split_by_arrival(spark, src, scratch, 3)
    paths = pipelines.run_live_counts(spark, scratch, DEFAULT_SPEC, max_files_per_trigger=1)
    paths = pipelines.run_live_counts(spark, scratch, DEFAULT_SPEC, max_files_per_trigger=1)
    cols = ["report_date", "branch", "wok", "sto_co", "io", "re", "ps", "io_core", "re_core", "ps_core",
            "io_alt", "re_alt", "ps_alt"]
    expected = ev_ops.day_counts(scan_milestones(spark, src).dropDuplicates(["event_id"]), DEFAULT_SPEC)
    assert _rows(pipelines.live_counts(spark, paths).read(), cols) == _rows(expected, cols)
    stored = spark.read.parquet(paths["events"])
    assert stored.count() == stored.select("event_id").distinct().count()
    assert stored.count() == scan_milestones(spark, src).select("event_id").distinct().count()


def test_lateness_against_brute_force(spark):
    # made-up events: day 1 events, a jump to day 2 beyond the grace period, then a straggler for day 1
    import datetime as dt
    rows = [
        (1, dt.datetime(2024, 1, 1, 10), dt.datetime(2024, 1, 1, 10, 1)),
        (2, dt.datetime(2024, 1, 2, 7), dt.datetime(2024, 1, 2, 7, 0)),
        (3, dt.datetime(2024, 1, 1, 23), dt.datetime(2024, 1, 2, 7, 5)),
        (4, dt.datetime(2024, 1, 1, 23), dt.datetime(2024, 1, 2, 5, 0)),
    ]
    df = spark.createDataFrame(rows, "event_id long, event_ts timestamp_ntz, ingest_ts timestamp_ntz")
    got = {r["event_id"]: r["late"] for r in ev_ops.mark_late(df, 375).collect()}
    # day 1 closes at 2024-01-02 06:15; event 3 arrives after event 2 (07:00 > 06:15): late
    assert got == {1: False, 2: False, 3: True, 4: False}


def test_running_maximum_independent_of_slices(spark, data_dir):
    ev = scan_milestones(spark, f"{data_dir}/sf0.001").dropDuplicates(["event_id"])
    ref = ev.toPandas().sort_values(["ingest_ts", "event_id"])
    expected = ref["event_ts"].cummax().shift(1)
    want = dict(zip(ref["event_id"], expected))
    for slices in (1, 3, 16):
        got = {r["event_id"]: r["seen_max"] for r in ev_ops.prefix_max_before(ev, slices=slices).collect()}
        for k, v in want.items():
            assert (got[k] is None and v != v) or got[k] == v, (slices, k)


def test_change_feed_in_batches_equals_batch_merge(spark, data_dir, scratch):
    from funnelkit.operators.merge import order_changes_merge
    from funnelkit.sources.tables import scan_changes, scan_orders
    src = f"{data_dir}/odd"
    spark.read.parquet(f"{src}/order_detail.parquet").write.parquet(f"{scratch}/order_detail.parquet")
    ch = scan_changes(spark, src).toPandas()
    folder = f"{scratch}/order_changes.parquet"
    os.makedirs(folder)
    size = -(-len(ch) // 3)
    for k in range(3):
        ch.iloc[k * size:(k + 1) * size].to_parquet(f"{folder}/part-{k:03d}.parquet", index=False,
                                                    coerce_timestamps="us")
    paths = pipelines.run_change_merge(spark, scratch, max_files_per_trigger=1)
    paths = pipelines.run_change_merge(spark, scratch, max_files_per_trigger=1)
    got = pipelines.latest_state(spark, scratch, paths)
    expected = order_changes_merge(scan_orders(spark, src), scan_changes(spark, src))
    cols = expected.columns
    assert _rows(got, cols) == _rows(expected, cols)


def test_live_outputs_equal_batch_reports(spark, scratch):
    # made-up events: the first file holds none in scope
    import datetime as dt
    from funnelkit.sources.tables import ORDER_MILESTONES
    from funnelkit.streaming import jobs
    day, site = dt.datetime(2024, 6, 3, 9), ("B1", "W1", "S1")
    event = lambda i, milestone, region, at: (i, i, milestone, at, at, region, *site, "NEW SALES", None, "Fiber")
    row = lambda values: dict(zip(("event_id", "order_id", "milestone", "event_ts", "ingest_ts", "region", "branch", "wok", "sto_co", "order_type",
                                   "service_id", "product_commercial_name"), values, strict=True))
    def add(*events):
        spark.createDataFrame([row(e) for e in events], ORDER_MILESTONES).coalesce(1).write.mode("append").parquet(f"{scratch}/order_milestones.parquet")
    spark.createDataFrame([("EAST", *site)], "regional string, branch string, wok string, sto string").write.parquet(f"{scratch}/territory_ref.parquet")
    spark.createDataFrame([("S1", "202406", "weekdays", "4", "2", "2")], "territory string, periode string, flag_days string, target_io string, "
                          "target_re string, target_ps string").write.parquet(f"{scratch}/site_targets.parquet")
    add(event(1, "IO", "WEST", day))
    assert jobs.live_day_counts_job(spark, scratch).count() == 0
    assert jobs.closing_area_reports_job(spark, scratch).count() == 0
    assert jobs.live_scorecard_job(spark, scratch).count() == 0
    add(event(2, "IO", "EAST", day), event(3, "PS", "EAST", day), event(2, "IO", "EAST", day), event(4, "IO", "WEST", day + dt.timedelta(days=1)))
    report = jobs.stream_live_area_report_job(spark, scratch, day="2024-06-03").collect()
    assert [(r["wok"], r["io"], r["ps"], r["target_io"], r["pct_io"], r["pct_ps"]) for r in report] == [("W1", 1, 1, 4.0, 25.0, 50.0)]
    assert [r["io"] for r in jobs.stream_live_area_report_job(spark, scratch).collect()] == [0]  # the latest event day is the 4th
    cells = {(r["territory"], r["col_no"]): (r["header_1"], r["header_2"], r["header_3"], r["value"]) for r in jobs.live_scorecard_job(spark, scratch).collect()}
    assert len(cells) == 5 * 17 and cells["W1", 5] == ("IO", "%Ach", "core", "25%") and cells["EAST", 4] == ("IO", "Sales", "total", "1")
    boards = jobs.live_leaderboards_job(spark, scratch).collect()
    assert sorted((r["level"], r["milestone"], r["position"], r["name"], r["actual"]) for r in boards) == [
        ("area", "io", 1, "W1", 1), ("area", "ps", 1, "W1", 1), ("branch", "io", 1, "B1", 1), ("branch", "ps", 1, "B1", 1)]
