"""Kept site counts: equal to counting all orders, and brought up to date from changed partitions only."""

import shutil

import pytest
from pyspark.sql import functions as F

from funnelkit.operators.levels import target_gate
from funnelkit.plans import jobs, kept_counts
from funnelkit.plans.reports import day_levels
from funnelkit.sources import parts
from funnelkit.sources.tables import Tables
from funnelkit.spec import COUNT_COLS, DEFAULT_SPEC, GROUP_KEYS
from funnelkit.testing.compare import normalized


def rows(df, columns=None):
    return normalized([tuple(r) for r in df.select(columns or df.columns).collect()])


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_sums_equal_the_full_scan(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    kept = jobs.site_counts_table_job(spark, root)
    days = kept.where("report_date IS NOT NULL").groupBy("report_date", *GROUP_KEYS).agg(*[F.sum(c).alias(c) for c in COUNT_COLS])
    assert rows(days) == rows(jobs.daily_funnel_history_job(spark, root), days.columns)
    volume = kept.groupBy(*GROUP_KEYS).agg(F.sum("orders").alias("n_orders"))
    assert rows(volume) == rows(jobs.site_volume_rank_job(spark, root), volume.columns)
    t = Tables(spark, root)
    day = jobs.resolve_day(t)
    report = target_gate(day_levels(t.orders, t.territory, t.targets, day, DEFAULT_SPEC, kept_counts.counts_on_day(kept, day)))
    assert rows(report) == rows(jobs.gated_levels_job(spark, root, day))


def test_only_changed_partitions_are_counted(spark, data_dir, scratch, monkeypatch):
    monkeypatch.setattr(parts, "MOST_FOLDERS", 2)
    source = f"{data_dir}/sf0.001"
    path = f"{scratch}/order_detail.parquet"
    days = ["2024-06-01", "2024-06-02", "2024-06-03", "2024-06-04"]
    orders = Tables(spark, source).orders
    orders.where(F.col("event_date").isin(days) | F.col("event_date").isNull()).repartition(1).write.partitionBy("event_date").parquet(path)
    table = parts.PartTable(spark, f"{scratch}/kept", "event_date", kept_counts.KEPT_COUNTS)

    def run():
        counted = kept_counts.refresh(Tables(spark, scratch).orders, table, DEFAULT_SPEC)
        assert rows(table.read()) == rows(kept_counts.partition_counts(Tables(spark, scratch).orders, DEFAULT_SPEC))
        return counted

    assert run() >= set(days)
    assert run() == set()
    for day in days[1:]:  # more rows in one partition each time, until folders are gathered
        orders.where(F.col("event_date") == day).drop("event_date").coalesce(1).write.mode("append").parquet(f"{path}/event_date={day}")
        assert run() == {day}
    assert len({folder for _, folder in table.parts().values()}) <= 2
    shutil.rmtree(f"{path}/event_date={days[0]}")
    assert run() == set() and days[0] not in table.parts()


def test_stopped_update_changes_nothing(spark, scratch, monkeypatch):
    schema = kept_counts.T.StructType([kept_counts.T.StructField("day", kept_counts.T.StringType()), kept_counts.T.StructField("n", kept_counts.T.LongType())])
    table = parts.PartTable(spark, f"{scratch}/t", "day", schema)
    make = lambda *r: spark.createDataFrame(list(r), schema)
    assert table.read().count() == 0
    table.update({"a": "1", "b": "1", "": "1"}, make(("a", 1), ("b", 2), (None, 3)))
    with monkeypatch.context() as m:
        m.setattr(table, "_commit", lambda parts: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            table.update({"a": "2", "b": "1"}, make(("a", 9)))
    assert sorted(map(tuple, table.read().collect()), key=str) == [("a", 1), ("b", 2), (None, 3)]
    table.update({"a": "2", "b": "1"}, make(("a", 9)))
    assert sorted(map(tuple, table.read().collect())) == [("a", 9), ("b", 2)]
