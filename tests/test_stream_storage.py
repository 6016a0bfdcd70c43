"""What stream batches store: few files a day, and nothing computed twice."""

import datetime as dt

import pytest

from funnelkit.sources.tables import ORDER_MILESTONES
from funnelkit.spec import DEFAULT_SPEC
from funnelkit.streaming import events as ev_ops
from funnelkit.streaming import jobs, pipelines

DAYS = 4


@pytest.fixture()
def tables(spark, scratch):
    """Made-up tables: 60 orders entered on each of a few days at two sites, one of them provisioned."""
    rows = [(i, i, "IO", at, at, "EAST", "B1", "W1", f"S{i % 2}", "NEW SALES", None, "Fiber")
            for i in range(60 * DAYS) for at in [dt.datetime(2024, 6, 3 + i // 60, 9, i % 60)]]
    end = dt.datetime(2024, 6, 20)
    rows.append((1000, 0, "PS", rows[0][3], rows[0][3], *rows[0][5:]))
    rows.append((1001, 1001, "IO", end, end, "WEST", *rows[0][6:]))
    spark.createDataFrame(rows, ORDER_MILESTONES).write.parquet(f"{scratch}/order_milestones.parquet")
    spark.createDataFrame([("EAST", "B1", "W1", "S0")], "regional string, branch string, wok string, sto string").write.parquet(f"{scratch}/territory_ref.parquet")
    spark.createDataFrame([("S0", "202406", "weekdays", "4", "2", "2")], "territory string, periode string, flag_days string, target_io string, "
                          "target_re string, target_ps string").write.parquet(f"{scratch}/site_targets.parquet")
    return scratch


def files(spark, path):
    return len(spark.read.parquet(path).inputFiles())


def test_scorecard_stream_stores_each_day_in_one_file(spark, tables):
    cells = jobs.live_scorecard_job(spark, tables)
    assert cells.select("report_date").distinct().count() == DAYS
    assert files(spark, pipelines.live_paths(spark, tables)["events"]) == DAYS + 1


def test_boards_and_digests_share_their_levels(spark, tables, monkeypatch):
    built, levels = [], jobs.live_levels
    monkeypatch.setattr(jobs, "live_levels", lambda session, root, counts, days, spec: built.append(len(days)) or levels(session, root, counts, days, spec))
    assert jobs.live_leaderboards_job(spark, tables).count() == DAYS * 4
    assert [n for n in built if n] == [DAYS]


def test_late_events_are_found_from_stored_arrivals(spark, tables, monkeypatch):
    read, mark = [], ev_ops.mark_late
    monkeypatch.setattr(ev_ops, "mark_late", lambda events, *rest: read.append(len(events.inputFiles())) or mark(events, *rest))
    assert jobs.late_event_audit_job(spark, tables).count() == 0
    assert len(read) == 1 and read[0] > 0


def test_closed_days_are_stored_in_one_file_each(spark, tables):
    closed = jobs.day_closing_job(spark, tables)
    assert {(r["report_date"].day, r["sto_co"], r["io"]) for r in closed.collect()} == {(3 + d, s, 30) for d in range(DAYS) for s in ("S0", "S1")}
    assert files(spark, pipelines.closing_paths(spark, tables, DEFAULT_SPEC)["closed"]) == DAYS


def test_alerts_read_one_file_a_day(spark, tables):
    alerts = jobs.stalled_order_alerts_job(spark, tables)
    assert {r["order_id"] for r in alerts.collect()} == set(range(1, 60 * DAYS))
    assert files(spark, pipelines.live_paths(spark, tables)["events"]) == DAYS + 1
