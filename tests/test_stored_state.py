"""Stored tables over several runs: orders that move, feeds that empty, batches that stop halfway and days that stay as they are."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from funnelkit.plans import jobs
from funnelkit.plans.checks import ConsistencyError
from funnelkit.sources import layers, sinks
from funnelkit.sources.tables import ORDER_MILESTONES, scan_changes, scan_milestones, scan_orders
from funnelkit.spec import DEFAULT_SPEC
from funnelkit.streaming import events as ev_ops
from funnelkit.streaming import jobs as stream_jobs
from funnelkit.streaming import pipelines
from funnelkit.testing.compare import normalized


def rows(df, columns=None):
    return normalized([tuple(r) for r in df.select(columns or df.columns).collect()])


def copy(spark, source, root, *names):
    for name in names:
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{root}/{name}.parquet")


def test_order_that_moves_to_another_day_has_one_row(spark, data_dir, scratch):
    order = scan_orders(spark, f"{data_dir}/sf0.001").where("event_date IS NOT NULL").limit(1).checkpoint()
    order.write.parquet(f"{scratch}/order_detail.parquet")
    first = jobs.order_fact_ingest_job(spark, scratch).first()
    order.withColumn("event_date", F.date_add("event_date", 1)).write.mode("overwrite").parquet(f"{scratch}/order_detail.parquet")
    moved = jobs.order_fact_ingest_job(spark, scratch).collect()
    assert [(r.order_id, r.event_date) for r in moved] == [(first.order_id, first.event_date + dt.timedelta(days=1))]


def test_restatement_outlasts_the_feed(spark, data_dir, scratch):
    source = f"{data_dir}/sf0.001"
    copy(spark, source, scratch, "order_detail", "order_changes")
    before = rows(jobs.report_restatement_job(spark, scratch))
    scan_changes(spark, source).limit(0).write.mode("overwrite").parquet(f"{scratch}/order_changes.parquet")
    assert before and rows(jobs.report_restatement_job(spark, scratch)) == before


def test_closing_digest_says_so(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    closing, running = (jobs.digest_job(spark, root, as_of).first() for as_of in ("2024-06-11 08:15:00", "2024-06-10 14:15:00"))
    assert closing.closing and "Closing" in closing.title and "2024-06-10" in closing.title
    assert not running.closing and "Closing" not in running.title and "12:15" in running.title


def test_failed_check_publishes_nothing(spark, data_dir, scratch, monkeypatch):
    from funnelkit.plans import run
    copy(spark, f"{data_dir}/sf0.001", scratch, "order_detail", "territory_ref", "site_targets")
    published = []
    monkeypatch.setattr(run, "_publish", lambda *rest: published.append(rest))
    counts = run.counts_on_day
    monkeypatch.setattr(run, "counts_on_day", lambda kept, day: counts(kept, day).withColumn("io", F.col("io") + 1))
    with pytest.raises(ConsistencyError, match="site_scope_counts"):
        run.scheduled_report_run(spark, scratch)
    assert not published


@pytest.mark.parametrize("job", ["counts", "closing"])
def test_stops_at_every_write_lose_nothing(spark, data_dir, scratch, monkeypatch, job):
    """Each run stops at its next write until none is left to stop; batches are folded on the way."""
    monkeypatch.setattr(layers, "MOST_BATCHES", 2)
    arrivals = Window.partitionBy().orderBy("ingest_ts", "event_id")
    events = scan_milestones(spark, f"{data_dir}/sf0.001").where("event_ts < '2024-01-20'").withColumn("part", F.ntile(5).over(arrivals)).checkpoint()
    for part in range(1, 6):
        events.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(f"{scratch}/order_milestones.parquet")
    replace, done = sinks.replace_partitions, [0, 0]

    def stopping(*args, **kwargs):
        done[0] += 1
        replace(*args, **kwargs)
        if done[0] > done[1]:
            done[:] = 0, done[1] + 1
            raise InterruptedError

    monkeypatch.setattr(sinks, "replace_partitions", stopping)
    run = {"counts": pipelines.run_live_counts, "closing": pipelines.run_day_closing}[job]
    for _ in range(5):
        with pytest.raises(Exception, match="InterruptedError"):
            run(spark, scratch, DEFAULT_SPEC, max_files_per_trigger=1)
        done[0] = 0
    monkeypatch.setattr(sinks, "replace_partitions", replace)
    paths = run(spark, scratch, DEFAULT_SPEC, max_files_per_trigger=1)
    all_events = spark.read.schema(ORDER_MILESTONES).parquet(f"{scratch}/order_milestones.parquet")
    if job == "counts":
        assert sinks.latest_snapshot(spark, f"{paths['counts']}/base")
        got, expected = pipelines.live_counts(spark, paths).read(), ev_ops.day_counts(all_events.dropDuplicates(["event_id"]), DEFAULT_SPEC)
    else:
        got, expected = pipelines.read_stored(spark, paths["closed"], pipelines.STORED_COUNTS), ev_ops.day_closing_batch(all_events, DEFAULT_SPEC)
    assert expected.count() and rows(got, expected.columns) == rows(expected)


def test_batch_of_one_day_replaces_one_day(spark, data_dir, scratch, monkeypatch):
    copy(spark, f"{data_dir}/sf0.001", scratch, "territory_ref", "site_targets")
    events = scan_milestones(spark, f"{data_dir}/sf0.001").where("event_ts < '2024-01-08' AND region = 'EAST' AND order_type = 'NEW SALES'").dropDuplicates(["event_id"])
    again = events.where("milestone = 'IO'").limit(1).withColumn("event_id", F.lit(-1).cast("long")).checkpoint()  # a made-up event at a known site
    events.coalesce(1).write.parquet(f"{scratch}/order_milestones.parquet")
    stream_jobs.live_scorecard_job(spark, scratch)
    built, build = [], stream_jobs.live_levels
    monkeypatch.setattr(stream_jobs, "live_levels", lambda session, root, counts, days, spec: built.append(days) or build(session, root, counts, days, spec))
    again.coalesce(1).write.mode("append").parquet(f"{scratch}/order_milestones.parquet")
    live = stream_jobs.live_scorecard_job(spark, scratch)
    assert [d for d in built if d] == [{again.first().event_ts.date().isoformat()}]
    root = f"{scratch}/fresh"
    copy(spark, scratch, root, "territory_ref", "site_targets", "order_milestones")
    assert rows(live) == rows(stream_jobs.live_scorecard_job(spark, root))
