"""Sinks that replace data without a window where readers see nothing.

* Snapshots: each write lands in a folder of its own. Only when it is complete is it named in the
  `commits` table, whose newest row says which snapshot is current. A failed write, a rewrite of the
  same snapshot included, leaves the previous one in place. Older versions stay on disk for the
  storage's own retention rules.
* Partitioned tables: `replace_partitions` rewrites only the partitions present in the new data;
  `replace_days` also empties the days of its range that have no rows any more.
"""

from __future__ import annotations

import datetime as dt
import re
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def export_grid(df: DataFrame, timestamp_format: str = "yyyy-MM-dd HH:mm:ss",
                date_format: str = "yyyy-MM-dd", overrides: dict[str, Column] | None = None) -> DataFrame:
    """Every column as text in its original order: timestamps and dates formatted, NULL as ''."""
    overrides = overrides or {}
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        kind = f.dataType.typeName()
        if f.name in overrides:
            text = overrides[f.name]
        elif kind in ("timestamp", "timestamp_ntz"):
            text = F.date_format(c, timestamp_format)
        elif kind == "date":
            text = F.date_format(c, date_format)
        else:
            text = c.cast("string")
        cols.append(F.coalesce(text, F.lit("")).alias(f.name))
    return df.select(*cols)


def _writer(df: DataFrame, fmt: str, partition_cols: list[str], header: bool):
    w = (df.write.format(fmt).mode("overwrite")
         .option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_cols))
    if fmt == "csv":
        w = w.option("header", header).option("emptyValue", "")
    return w


def replace_partitions(df: DataFrame, path: str, partition_cols: list[str], fmt: str = "parquet") -> None:
    """Write `df`, replacing only the partitions it holds; other partitions stay.

    Rows are rebalanced by the partition columns first: AQE groups each
    partition value into few files and splits a skewed value across tasks,
    so neither small files nor one huge day hold the write back.
    """
    _writer(df.hint("rebalance", *partition_cols), fmt, partition_cols, header=True).save(path)


def _files(spark: SparkSession, path: str) -> set[str]:
    try:
        return set(spark.read.parquet(path).inputFiles())
    except AnalysisException:
        return set()


def clear_partition(spark: SparkSession, path: str, column: str, value: str) -> None:
    """Empty one stored partition of a Parquet table; without such a partition, nothing happens."""
    try:
        stored = spark.read.parquet(path)
    except AnalysisException:
        return
    if column in stored.columns and not stored.where(F.col(column) == value).isEmpty():
        schema = StructType([f for f in stored.schema if f.name != column])
        spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{path}/{column}={value}")


def replace_days(df: DataFrame, path: str, column: str, first: dt.date, last: dt.date) -> None:
    """Replace the days [first, last] of a Parquet table by `df`; a stored day without new rows ends up empty.

    Every write names its files anew, so files still listed afterwards belong to days that got no rows.
    """
    spark = df.sparkSession
    before = _files(spark, path)
    replace_partitions(df, path, [column])
    kept = before & _files(spark, path)
    days = {m[1] for f in kept if (m := re.search(rf"/{column}=(\d{{4}}-\d\d-\d\d)/", f))}
    for day in sorted(d for d in days if first.isoformat() <= d <= last.isoformat()):
        clear_partition(spark, path, column, day)


def write_snapshot(df: DataFrame, path: str, snapshot_id: str, fmt: str = "csv", header: bool = True, partition_cols: tuple[str, ...] = ()) -> str:
    """Write one snapshot to a new folder, make it the current one, and return the folder.

    An empty snapshot still writes its header, so it replaces the previous one.
    """
    name = f"{snapshot_id}-{uuid.uuid4().hex}"
    w = (df.hint("rebalance", *partition_cols) if partition_cols else df).write.format(fmt).partitionBy(*partition_cols)
    if fmt == "csv":
        w = w.option("header", header).option("emptyValue", "")
    w.save(f"{path}/versions/{name}")
    commit = df.sparkSession.range(1).coalesce(1).select(F.lit(name).alias("name"), F.lit(time.time_ns()).alias("committed_ns"))
    commit.write.mode("append").parquet(f"{path}/commits")
    return f"{path}/versions/{name}"


def read_snapshot(spark: SparkSession, folder: str, fmt: str = "csv", schema=None) -> DataFrame:
    """One snapshot's rows; text fields may hold line breaks."""
    reader = spark.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", True).option("inferSchema", False).option("multiLine", True)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(folder)


def latest_snapshot(spark: SparkSession, path: str) -> str | None:
    """The folder of the snapshot that was committed last, if any."""
    try:
        return f"{path}/versions/" + spark.read.parquet(f"{path}/commits").agg(F.max_by("name", "committed_ns")).first()[0]
    except AnalysisException:
        return None


def read_latest_snapshot(spark: SparkSession, path: str, fmt: str = "csv", schema=None) -> DataFrame:
    """The snapshot that was committed last."""
    folder = latest_snapshot(spark, path)
    if folder is None:
        raise FileNotFoundError(f"no committed snapshot under {path}")
    return read_snapshot(spark, folder, fmt, schema)
