"""The nightly refresh and the proposal of targets."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from funnelkit.plans import jobs, nightly
from funnelkit.plans.checks import ConsistencyError
from funnelkit.sources import sinks
from funnelkit.sources.tables import scan_changes
from funnelkit.testing.compare import duckdb_rows, normalized


def rows(df):
    return normalized([tuple(r) for r in df.collect()])


@pytest.fixture()
def root(spark, data_dir, scratch):
    for name in ("order_detail", "order_changes", "territory_ref", "site_targets"):
        spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").write.parquet(f"{scratch}/{name}.parquet")
    return scratch


def test_refresh_republishes_changed_days_only(spark, root, monkeypatch):
    changes = scan_changes(spark, root).checkpoint()
    changes.limit(0).write.mode("overwrite").parquet(f"{root}/order_changes.parquet")
    first = jobs.nightly_refresh_job(spark, root)
    assert first.where("changed").isEmpty()
    before = rows(first)

    written, replace = [], sinks.replace_partitions
    monkeypatch.setattr(sinks, "replace_partitions", lambda df, path, *rest: (
        written.append(df.select("report_date").distinct().count()) if "nightly" in path else None, replace(df, path, *rest)))
    one = changes.where("region = 'EAST' AND order_type = 'NEW SALES' AND io_ts IS NOT NULL").orderBy("change_id").limit(1)
    # made up for the test: a correction that moves the order's entry by a day
    one = one.withColumns({"io_ts": F.expr("io_ts + INTERVAL 1 DAY"), "last_update": F.lit("2030-01-01").cast("timestamp_ntz")}).checkpoint()
    one.write.mode("overwrite").parquet(f"{root}/order_changes.parquet")
    check = nightly.check_days
    monkeypatch.setattr(nightly, "check_days", lambda reports, counts, *rest: check(reports, counts.withColumn("io", F.col("io") + 1), *rest))
    with pytest.raises(ConsistencyError):
        jobs.nightly_refresh_job(spark, root)
    assert not written
    monkeypatch.setattr(nightly, "check_days", check)
    second = jobs.nightly_refresh_job(spark, root)
    assert 0 < written[0] < 10 and rows(second) != before
    assert rows(jobs.nightly_refresh_job(spark, root)) == rows(second) and len(written) == 1

    day = one.first().io_ts.date()
    merged = jobs.order_changes_merge_job(spark, root).withColumn("event_date", F.lit(None).cast("date"))
    orders = spark.read.parquet(f"{root}/order_detail.parquet").limit(0).unionByName(merged.drop("source"), allowMissingColumns=True).checkpoint()
    orders.write.mode("overwrite").parquet(f"{root}/order_detail.parquet")
    expected = jobs.gated_levels_job(spark, root, day)
    assert rows(second.where(F.col("report_date") == F.lit(day)).select(expected.columns)) == rows(expected)


def test_day_without_orders_leaves_the_reports(spark, scratch):
    """Made-up rows: one day changes, one disappears and one stays."""
    table = lambda *days: spark.createDataFrame([(dt.date(2024, 1, day), name) for day, name in days], "report_date date, name string").checkpoint()
    nightly.publish_days(table((1, "a"), (2, "b"), (2, "c"), (3, None)), scratch)
    left = table((2, "b"), (3, None))
    assert rows(nightly.publish_days(left, scratch)) == rows(left)
    assert nightly.publish_days(left.limit(0), scratch).isEmpty()


ACTUALS = """
WITH core AS (
    SELECT DISTINCT ON (order_id) order_id, sto_co, io_ts, re_ts, ps_ts FROM order_detail
    WHERE region IN ('EAST', 'EAST-ALT') AND order_type = 'NEW SALES' AND NOT regexp_matches(lower(product_commercial_name), 'orbit|eznet')
), reached AS (
    SELECT sto_co, 'target_io' AS m, io_ts::DATE AS day FROM core UNION ALL
    SELECT sto_co, 'target_re', re_ts::DATE FROM core UNION ALL
    SELECT sto_co, 'target_ps', ps_ts::DATE FROM core
)
SELECT sto_co, if(dayofweek(day) IN (0, 6), 'weekend', 'weekdays'), m, month(day), count(*) FROM reached WHERE day >= '2024-05-01' GROUP BY ALL
"""


def test_proposed_targets_beat_last_month(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    proposed = jobs.target_proposal_job(spark, root).collect()
    assert {r.periode for r in proposed} == {"202406"} and len({(r.territory, r.flag_days) for r in proposed}) == len(proposed)
    counted = {tuple(r[:4]): r[4] for r in duckdb_rows(ACTUALS, root)[1]}
    days = {(5, "weekdays"): 23, (5, "weekend"): 8, (6, "weekdays"): 20, (6, "weekend"): 10}
    error = last_month = 0
    for r in proposed:
        for m in ("target_io", "target_re", "target_ps"):
            may, june = (counted.get((r.territory, r.flag_days, m, month), 0) / days[month, r.flag_days] for month in (5, 6))
            error, last_month = error + abs(r[m] - june), last_month + abs(may - june)
    assert 0 < error < 0.95 * last_month
