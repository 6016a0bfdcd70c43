"""The history of order states over several runs."""

from pyspark.sql import functions as F

from funnelkit.operators.states import states_at
from funnelkit.plans import jobs
from funnelkit.sources import layers
from funnelkit.sources.tables import scan_changes, scan_orders
from funnelkit.testing.compare import normalized


def rows(df):
    return normalized([tuple(r) for r in df.collect()])


def test_late_and_repeated_changes_fall_into_place(spark, data_dir, scratch, monkeypatch):
    """The newest changes arrive first; each later run brings older ones, and all earlier ones again."""
    source = f"{data_dir}/sf0.001"
    scan_orders(spark, source).write.parquet(f"{scratch}/order_detail.parquet")
    changes = scan_changes(spark, source)
    added, add = [], layers.LayeredTable.add
    monkeypatch.setattr(layers.LayeredTable, "add", lambda table, new, batch: added.append(new.count()) or add(table, new, batch))
    for part in (2, 1, 0, 0):
        changes.where(F.col("change_id") % 3 >= part).write.mode("overwrite").parquet(f"{scratch}/order_changes.parquet")
        history = jobs.order_state_history_job(spark, scratch)
    assert len(added) == 3 and all(added)
    assert rows(history) == rows(jobs.order_state_history_job(spark, source))

    current = history.where("is_current").withColumnRenamed("valid_from", "last_update")
    merged = jobs.order_changes_merge_job(spark, source)
    assert rows(current.select(merged.columns)) == rows(merged)
    then = states_at(history, F.lit("2024-05-01").cast("timestamp_ntz"))
    assert then.count() == then.select("order_id").distinct().count() > 0
    assert then.where("valid_from >= '2024-05-02'").isEmpty()
