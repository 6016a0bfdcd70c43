"""Tables that batches only add to, folded together now and then so that reading them stays fast.

Each batch writes its rows to a partition of its own, which a repeated batch replaces. Reading folds those
rows over a base. After enough batches, all that are surely complete are folded into a new base, which takes
effect with one commit: a stop before it leaves the old base and the batches as they are. Folded batches are
no longer read; their files stay for the storage's own retention rules.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from funnelkit.sources import sinks

#: Batches that may lie over the base before they are folded into it.
MOST_BATCHES = 20


class LayeredTable:
    """The table at `path`. `fold` merges rows of several batches; folding folded rows with further ones must give the same.

    `needed` picks the rows that a new base still has to hold.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, fold: Callable[[DataFrame], DataFrame],
                 needed: Callable[[DataFrame], DataFrame] = lambda rows: rows):
        self.spark, self.path, self.schema, self.fold, self.needed = spark, path, schema, fold, needed

    def _base(self) -> tuple[int, str | None]:
        """The last batch in the base, and the base's folder."""
        folder = sinks.latest_snapshot(self.spark, f"{self.path}/base")
        return (-1, None) if folder is None else (int(re.search(r"/upto(\d+)-[0-9a-f]+$", folder)[1]), folder)

    def _batches(self) -> DataFrame:
        schema = StructType([*self.schema, StructField("batch_id", LongType())])
        try:
            return self.spark.read.schema(schema).parquet(f"{self.path}/batches")
        except AnalysisException:  # nothing is stored yet
            return self.spark.createDataFrame([], schema)

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Stores a batch's rows. Batches must be added in rising order; the same one again replaces its rows."""
        self._gather(batch_id)
        batch = self.fold(rows.select(self.schema.names)).select(*self.schema.names, F.lit(batch_id).cast("long").alias("batch_id"))
        sinks.replace_partitions(batch, f"{self.path}/batches", ["batch_id"])

    def read(self, before: int | None = None) -> DataFrame:
        """All rows folded; `before` leaves out a batch and later ones, which may be about to be repeated."""
        upto, folder = self._base()
        newer = F.col("batch_id") > upto
        rows = self._batches().where(newer if before is None else newer & (F.col("batch_id") < before)).select(self.schema.names)
        if folder:
            rows = rows.unionByName(self.spark.read.schema(self.schema).parquet(folder))
        return self.fold(rows)

    def _gather(self, current: int) -> None:
        """Folds batches before the current one, which may yet be repeated, into a new base once there are many."""
        upto, _ = self._base()
        waiting = [r[0] for r in self._batches().where((F.col("batch_id") > upto) & (F.col("batch_id") < current)).select("batch_id").distinct().collect()]
        if len(waiting) >= MOST_BATCHES:
            sinks.write_snapshot(self.needed(self.read(before=current)), f"{self.path}/base", f"upto{max(waiting)}", "parquet")
