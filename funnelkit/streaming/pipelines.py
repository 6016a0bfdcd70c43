"""Streaming pipelines over the milestone events and the change feed.

Each pipeline reads its table as a file stream with a declared schema and
handles every micro-batch in foreachBatch, writing to tables under the shared
checkpoint folder. Redelivered events are dropped by the stream's own state, which
looks up only the ids of a batch. What a batch adds is stored under its number: a
replay after a failure, or a restart from the checkpoint, writes the same rows to
the same place, so nothing is lost or counted twice. Earlier events are never read again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from funnelkit.functions.clock import ntz_literal
from funnelkit.operators.merge import STATE_COLS, order_changes_merge, winning_changes
from funnelkit.sources import sinks
from funnelkit.sources.layers import LayeredTable
from funnelkit.sources.storage import job_dir
from funnelkit.sources.tables import ORDER_CHANGES, ORDER_MILESTONES, scan_orders, stream_table
from funnelkit.spec import COUNT_COLS, DEFAULT_SPEC, GROUP_KEYS, ReportSpec
from funnelkit.streaming import events as ev_ops

EVENT_COLS = [f.name for f in ORDER_MILESTONES.fields]
DAY_COL = "event_day"
# Stored event tables: the delivered columns plus the day partition.
STORED_EVENTS = T.StructType([*ORDER_MILESTONES.fields, T.StructField(DAY_COL, T.DateType(), True)])
BATCHED_EVENTS = T.StructType([*STORED_EVENTS, T.StructField("batch_id", T.LongType(), True)])
# Stored day counts: report_date partition plus site group and the nine counts.
STORED_COUNTS = T.StructType(
    [T.StructField(k, T.StringType(), True) for k in GROUP_KEYS]
    + [T.StructField(c, T.LongType(), True) for c in COUNT_COLS]
    + [T.StructField("report_date", T.DateType(), True)])
# Bumped when the layout of stored stream state changes, so old state is never mixed in.
STATE_VERSION = "v2"


def _read_or_none(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except AnalysisException:
        return None


def read_stored(spark: SparkSession, path: str, schema) -> DataFrame:
    """A stored stream table with its declared schema; empty when nothing was written yet."""
    found = _read_or_none(spark, path, schema)
    return found if found is not None else spark.createDataFrame([], schema)


# State, such as the ids of all events, is kept on disk, not in memory; counting its rows would look up every id once more.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
ADAPTIVE = "spark.sql.adaptive.enabled"


@contextmanager
def _settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Holds session settings for a while and then puts back what was there."""
    before = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    """Runs the stream over what has arrived.

    A stream turns adaptive execution off in its own session. Handlers get it back as the caller has it:
    without it nothing is rebalanced, and every task writes a file into every day's folder.
    """
    spark = stream.sparkSession
    adaptive = spark.conf.get(ADAPTIVE)

    def handle(batch: DataFrame, batch_id: int) -> None:
        with _settings(batch.sparkSession, {ADAPTIVE: adaptive}):
            handler(batch, batch_id)

    with _settings(spark, STATE_CONF):
        query = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
                 .trigger(availableNow=True).start())
    query.awaitTermination()


def summed_counts(rows: DataFrame) -> DataFrame:
    return rows.groupBy("report_date", *GROUP_KEYS).agg(*[F.sum(c).alias(c) for c in COUNT_COLS])


def store_events(events: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Stores a batch's events by day and returns them as stored, so that what follows does not run the stream's state again."""
    session = events.sparkSession
    dated = events.select(*EVENT_COLS, F.to_date("event_ts").alias(DAY_COL), F.lit(batch_id).cast("long").alias("batch_id"))
    sinks.replace_partitions(dated, path, [DAY_COL, "batch_id"])
    return read_stored(session, path, BATCHED_EVENTS).where(F.col("batch_id") == batch_id)


# ---- live counts (and the ingested event table) ---------------------------------------------

def live_paths(spark: SparkSession, root: str, spec: ReportSpec = DEFAULT_SPEC) -> dict[str, str]:
    base = job_dir(spark, f"live_{STATE_VERSION}", root, spec=spec)
    return {k: f"{base}/{k}" for k in ("events", "counts", "outputs", "_checkpoint")}


def live_counts(spark: SparkSession, paths: dict[str, str]) -> LayeredTable:
    """The day counts: what each batch added, summed on reading."""
    return LayeredTable(spark, paths["counts"], STORED_COUNTS, summed_counts)


def run_live_counts(spark: SparkSession, root: str, spec: ReportSpec = DEFAULT_SPEC,
                    max_files_per_trigger: int | None = None,
                    refresh: Callable[[SparkSession, dict[str, str]], None] | None = None) -> dict[str, str]:
    """Ingest events exactly once and keep per-day site counts current.

    Each batch adds the counts of its own new events. `refresh` then brings up to date
    whatever is made from them; it also runs when no new events have come, as
    another run may have stored them.
    """
    paths = live_paths(spark, root, spec)
    refreshed = []

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        stored = store_events(batch, paths["events"], batch_id)
        live_counts(session, paths).add(ev_ops.day_counts(stored, spec), batch_id)
        if refresh:
            refresh(session, paths)
            refreshed.append(batch_id)

    stream = stream_table(spark, root, "order_milestones", max_files_per_trigger).dropDuplicates(["event_id"])
    _run(stream, handle, paths["_checkpoint"])
    if refresh and not refreshed:
        refresh(spark, paths)
    return paths


# ---- day closing -----------------------------------------------------------------------------

def closing_paths(spark: SparkSession, root: str, spec: ReportSpec = DEFAULT_SPEC) -> dict[str, str]:
    base = job_dir(spark, f"closing_{STATE_VERSION}", root, spec=spec)
    return {k: f"{base}/{k}" for k in ("arrived", "marked", "open", "progress", "late", "closed", "_checkpoint")}


LATEST = T.StructType([T.StructField("max_event_ts", T.TimestampNTZType())])
MARKED_EVENTS = T.StructType([*ORDER_MILESTONES.fields, T.StructField("late", T.BooleanType(), True)])


def store_batch(rows: DataFrame, path: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """Stores a batch's rows in a partition of its own and returns them as stored, so that what follows does not compute them again."""
    (rows.select(*schema.names, F.lit(batch_id).cast("long").alias("batch_id")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path))
    stored = read_stored(rows.sparkSession, path, T.StructType([*schema.fields, T.StructField("batch_id", T.LongType(), True)]))
    return stored.where(F.col("batch_id") == batch_id)


def run_day_closing(spark: SparkSession, root: str, spec: ReportSpec = DEFAULT_SPEC,
                    max_files_per_trigger: int | None = None) -> dict[str, str]:
    """Emit each day's final counts once, after the grace period, leaving out late events.

    Lateness is decided per event, in arrival order, against the greatest
    event_ts of everything that arrived before it: the maximum carried from
    earlier batches combined with a running maximum inside the batch. Besides that
    maximum, only the counts of days that are still open are carried: a batch adds
    those of its own events. Days whose end plus grace is not after the overall
    maximum are closed: their counts go to `closed` once, and late events to `late`.
    """
    paths = closing_paths(spark, root, spec)

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        progress = LayeredTable(session, paths["progress"], LATEST, lambda rows: rows.groupBy().agg(F.max("max_event_ts").alias("max_event_ts")))
        emitted = [r[0] for r in read_stored(session, paths["closed"], STORED_COUNTS).select("report_date").distinct().collect()]
        open_days = LayeredTable(session, paths["open"], STORED_COUNTS, summed_counts, lambda rows: rows.where(~F.col("report_date").isin(emitted)))
        carried = progress.read(before=batch_id).first()[0]
        # ranges of arrivals are sampled before they are cut: from the stored rows, as each pass over the batch runs the stream's state
        arrived = store_batch(batch, paths["arrived"], ORDER_MILESTONES, batch_id).drop("batch_id")
        progress.add(arrived.select(F.max("event_ts").alias("max_event_ts")), batch_id)
        marked = ev_ops.mark_late(arrived, spec.grace_minutes, None if carried is None else ntz_literal(carried))
        stored = store_batch(ev_ops.scope_events(marked, spec), paths["marked"], MARKED_EVENTS, batch_id)
        late = stored.where("late").select(*EVENT_COLS, F.to_date("event_ts").alias(DAY_COL), "batch_id")
        sinks.replace_partitions(late, paths["late"], ["batch_id"])
        open_days.add(ev_ops.day_counts(stored.where("NOT late"), spec), batch_id)
        overall = progress.read().first()[0]
        if overall is not None:
            due = ev_ops.day_close_time(spec.grace_minutes, F.col("report_date")) <= ntz_literal(overall)
            sinks.replace_partitions(open_days.read().where(due & ~F.col("report_date").isin(emitted)), paths["closed"], ["report_date"])

    stream = stream_table(spark, root, "order_milestones", max_files_per_trigger).dropDuplicates(["event_id"])
    _run(stream, handle, paths["_checkpoint"])
    return paths


# ---- change feed -----------------------------------------------------------------------------

# Winning changes as stored: the state columns and the change they came with.
STORED_CHANGES = T.StructType([f for f in ORDER_CHANGES.fields if f.name in (*STATE_COLS, "change_id")])


def change_paths(spark: SparkSession, root: str) -> dict[str, str]:
    base = job_dir(spark, f"change_merge_{STATE_VERSION}", root)
    return {k: f"{base}/{k}" for k in ("changes", "_checkpoint")}


def stored_changes(spark: SparkSession, path: str) -> LayeredTable:
    """The winning change of every order, as batches have brought them."""
    return LayeredTable(spark, path, STORED_CHANGES, lambda rows: winning_changes(rows, keep_id=True))


def run_change_merge(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> dict[str, str]:
    """Store the winning change per order of each micro-batch of the change feed.

    A batch writes only its own changes. The orders themselves are never rewritten:
    `latest_state` puts the changes over them.
    """
    paths = change_paths(spark, root)
    _run(stream_table(spark, root, "order_changes", max_files_per_trigger),
         lambda batch, batch_id: stored_changes(batch.sparkSession, paths["changes"]).add(batch, batch_id), paths["_checkpoint"])
    return paths


def latest_state(spark: SparkSession, root: str, paths: dict[str, str]) -> DataFrame:
    """The current order state (one row per order_id): the snapshot under all stored changes."""
    return order_changes_merge(scan_orders(spark, root), stored_changes(spark, paths["changes"]).read())
