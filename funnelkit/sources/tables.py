"""Declared schemas and scans of the five funnel tables.

A table set lives in one folder as `<name>.parquet` (a file or a folder of
files). Scans use declared schemas, so a changed upstream type fails loudly
instead of silently changing results, and they select only what is asked for so
column pruning and filter pushdown reach Parquet.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I = T.StringType(), T.LongType(), T.IntegerType()
TS, D = T.TimestampNTZType(), T.DateType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ORDER_DETAIL = _schema(
    ("order_id", L), ("sto_co", S), ("branch", S), ("wok", S), ("region", S),
    ("order_type", S), ("order_status", S), ("process_state", S), ("order_channel", S),
    ("service_id", S), ("product_commercial_name", S), ("price_package", S),
    ("segmentation", S), ("name", S), ("no_handphone", S), ("address", S),
    ("longitude", S), ("latitude", S), ("order_ts", TS), ("io_ts", TS), ("re_ts", TS),
    ("ps_ts", TS), ("completed_ts", TS), ("fallout_ts", TS), ("fallout_category", S),
    ("fallout_reason", S), ("order_duration", S), ("list_sn_ont", S), ("count_sn_ont", I),
    ("order_id_prev", L), ("order_id_next", L), ("c_engineermemo", S), ("last_update", TS),
    ("event_date", D), ("load_ts", TS),
)

ORDER_MILESTONES = _schema(
    ("event_id", L), ("order_id", L), ("milestone", S), ("event_ts", TS), ("ingest_ts", TS),
    ("region", S), ("branch", S), ("wok", S), ("sto_co", S), ("order_type", S),
    ("service_id", S), ("product_commercial_name", S),
)

ORDER_CHANGES = _schema(
    ("change_id", L), ("order_id", L), ("sto_co", S), ("branch", S), ("wok", S), ("region", S),
    ("order_type", S), ("service_id", S), ("product_commercial_name", S), ("io_ts", TS),
    ("re_ts", TS), ("ps_ts", TS), ("order_status", S), ("process_state", S),
    ("last_update", TS), ("extract_ts", TS),
)

TERRITORY_REF = _schema(("regional", S), ("branch", S), ("wok", S), ("sto", S))

SITE_TARGETS = _schema(
    ("territory", S), ("periode", S), ("flag_days", S),
    ("target_io", S), ("target_re", S), ("target_ps", S),
)

SCHEMAS = {
    "order_detail": ORDER_DETAIL,
    "order_milestones": ORDER_MILESTONES,
    "order_changes": ORDER_CHANGES,
    "territory_ref": TERRITORY_REF,
    "site_targets": SITE_TARGETS,
}


class SchemaMismatch(ValueError):
    """The stored files do not carry the declared columns and types."""


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def check_schema(spark: SparkSession, path: str, declared: T.StructType) -> None:
    """Fail when a declared column is missing or stored with another type."""
    stored = {f.name: f.dataType for f in spark.read.parquet(path).schema.fields}
    bad = [
        f"{f.name}: declared {f.dataType.simpleString()}, stored "
        f"{stored[f.name].simpleString() if f.name in stored else 'missing'}"
        for f in declared.fields
        if stored.get(f.name) != f.dataType
    ]
    if bad:
        raise SchemaMismatch(f"{path}: " + "; ".join(bad))


def scan(spark: SparkSession, root: str, name: str, strict: bool = False) -> DataFrame:
    """Scan one table with its declared schema; `strict` first checks the stored schema."""
    path = table_path(root, name)
    schema = SCHEMAS[name]
    if strict:
        check_schema(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


def scan_orders(spark: SparkSession, root: str) -> DataFrame:
    return scan(spark, root, "order_detail")


def scan_territory(spark: SparkSession, root: str) -> DataFrame:
    return scan(spark, root, "territory_ref")


def scan_targets(spark: SparkSession, root: str) -> DataFrame:
    return scan(spark, root, "site_targets")


def scan_milestones(spark: SparkSession, root: str) -> DataFrame:
    return scan(spark, root, "order_milestones")


def scan_changes(spark: SparkSession, root: str) -> DataFrame:
    return scan(spark, root, "order_changes")


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a file stream with its declared schema.

    A stream source watches a folder. When the table is a single file, the
    stream watches its folder and admits only that file name.
    """
    path = table_path(root, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path):
        folder, file_name = os.path.split(path)
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)


@dataclass(frozen=True)
class Tables:
    """The funnel tables of one folder, scanned lazily."""

    spark: SparkSession
    root: str

    @property
    def orders(self) -> DataFrame:
        return scan_orders(self.spark, self.root)

    @property
    def territory(self) -> DataFrame:
        return scan_territory(self.spark, self.root)

    @property
    def targets(self) -> DataFrame:
        return scan_targets(self.spark, self.root)

    @property
    def milestones(self) -> DataFrame:
        return scan_milestones(self.spark, self.root)

    @property
    def changes(self) -> DataFrame:
        return scan_changes(self.spark, self.root)
