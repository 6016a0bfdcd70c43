"""Work done once per distinct text, and stored so that later runs do it only for new texts.

A result is named by the digest of its text and the version of what was applied to it, such as a rule set
or a tokenizer. A new version starts afresh.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelkit.llm.text import whole
from funnelkit.sources.layers import LayeredTable

Work = Callable[[DataFrame], DataFrame]


def digest() -> Column:
    """The content address of `text`; a null text is an empty one."""
    return F.unhex(F.sha2(whole(), 256))


class DigestStore:
    """Stored results at `path`, one `value` (name and type) per digest and version.

    One run at a time may add to a store. A run that stops midway leaves it as it was. Small tables of the
    digests that a run found missing stay beside it for the storage's own retention rules.
    """

    def __init__(self, spark: SparkSession, path: str, value: str):
        self.spark, self.path = spark, path
        self.rows = LayeredTable(spark, f"{path}/results", StructType.fromDDL(f"digest binary, version string, {value}"),
                                 lambda rows: rows.dropDuplicates(["digest", "version"]))

    def read(self, version: str) -> DataFrame:
        return self.rows.read().where(F.col("version") == version).drop("version")

    def missing(self, texts: DataFrame, version: str) -> DataFrame:
        """One row for each distinct text (digest, text) without a stored result.

        The missing digests are written first. Spark then knows their size: few are sent to every task, and
        the texts that have a result are never shuffled.
        """
        known, each = self.read(version), texts.dropDuplicates(["digest"])
        if known.isEmpty():
            return each
        path = f"{self.path}/missing/{uuid.uuid4().hex}"
        texts.select("digest").distinct().join(known, "digest", "left_anti").write.parquet(path)
        return each.join(self.spark.read.schema("digest binary").parquet(path), "digest", "left_semi")

    def add(self, results: DataFrame, version: str) -> None:
        self.rows.add(results.withColumn("version", F.lit(version)), time.time_ns())


def results(texts: DataFrame, work: Work, version: str, store: DigestStore | None) -> DataFrame:
    """What `work` gives for every distinct text, one row per digest; with a store, only missing texts are worked on."""
    if store is None:
        return work(texts.dropDuplicates(["digest"]))
    store.add(work(store.missing(texts, version)), version)
    return store.read(version)
