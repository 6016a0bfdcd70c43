"""Parallel read of the order table from an operational relational database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_source(spark: SparkSession, url: str, table: str, partition_col: str,
                lower_bound, upper_bound, num_partitions: int, properties: dict | None = None,
                session_zone: str = "+07:00") -> DataFrame:
    """Read `table` in `num_partitions` range slices of `partition_col`.

    Each executor opens its own connection and reads one slice, so the read
    scales with the cluster instead of funnelling through one connection. The
    session's time zone is set on every connection so timestamp columns come
    back as business wall time. Bounds only shape the slices; rows outside them
    land in the first and last slice, none are dropped.
    """
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("partitionColumn", partition_col)
        .option("lowerBound", str(lower_bound))
        .option("upperBound", str(upper_bound))
        .option("numPartitions", num_partitions)
        .option("fetchsize", 10000)
        .option("sessionInitStatement", f"SET time_zone = '{session_zone}'")
        .option("preferTimestampNTZ", True)
    )
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()
