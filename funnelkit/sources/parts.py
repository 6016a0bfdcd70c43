"""Tables made of parts, such as days, of which each update replaces only those that changed.

An update writes its rows to a folder of their own. Only then does it commit a list that says, for every part,
which folder holds its rows and what they were made from. Readers follow the latest list, so they see an update
as a whole or not at all, and a stopped update leaves nothing behind that counts. Once parts are spread over
many folders, an update gathers them in one. Older folders stay for the storage's own retention rules.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from funnelkit.sources import sinks

#: Folders that hold current parts before they are gathered.
MOST_FOLDERS = 24
LIST = "part string, made_from string, folder string"


def part_name(value: Column) -> Column:
    """A part's name: its value as text, '' for NULL."""
    return F.coalesce(value.cast("string"), F.lit(""))


class PartTable:
    """The table at `path`, whose rows belong to the part that `column` names."""

    def __init__(self, spark: SparkSession, path: str, column: str, schema: StructType):
        self.spark, self.path, self.column, self.schema = spark, path, column, schema

    def parts(self) -> dict[str, tuple[str, str]]:
        """Every part with what it was made from and its folder; the driver holds one such entry for each part."""
        try:
            listed = sinks.read_latest_snapshot(self.spark, f"{self.path}/parts", "parquet")
        except FileNotFoundError:
            return {}
        return {r.part: (r.made_from, r.folder) for r in listed.collect()}

    def stale(self, made_from: dict[str, str]) -> set[str]:
        """Parts that are missing here or were made from something else."""
        known = self.parts()
        return {part for part, source in made_from.items() if known.get(part, (None,))[0] != source}

    def update(self, made_from: dict[str, str], rows: DataFrame | None) -> None:
        """Makes `made_from` (part: source) the table's parts. `rows` has all rows of the stale ones; parts not named are dropped."""
        known, stale = self.parts(), self.stale(made_from)
        if not stale and known.keys() == made_from.keys():
            return
        folder = self._write(rows) if stale else ""
        current = {part: (source, folder if part in stale else known[part][1]) for part, source in made_from.items()}
        self._commit(current)
        if len({f for _, f in current.values()}) > MOST_FOLDERS:
            folder = self._write(self.read())
            self._commit({part: (source, folder) for part, (source, _) in current.items()})

    def _write(self, rows: DataFrame) -> str:
        folder = uuid.uuid4().hex
        rows.select(self.schema.names).hint("rebalance", self.column).write.parquet(f"{self.path}/rows/folder={folder}")
        return folder

    def _commit(self, parts: dict[str, tuple[str, str]]) -> None:
        listed = self.spark.createDataFrame([(part, *rest) for part, rest in parts.items()], LIST).coalesce(1)
        sinks.write_snapshot(listed, f"{self.path}/parts", "parts", "parquet")

    def read(self) -> DataFrame:
        """The current rows of all parts."""
        parts = self.parts()
        folders = sorted({folder for _, folder in parts.values()})
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        rows = (self.spark.read.schema(self.schema).option("basePath", f"{self.path}/rows")
                .parquet(*[f"{self.path}/rows/folder={folder}" for folder in folders]))
        current = self.spark.createDataFrame([(part, folder) for part, (_, folder) in parts.items()], "_part string, _folder string")
        named = rows.withColumn("_of", F.regexp_extract(F.col("_metadata.file_path"), "/folder=([0-9a-f]+)/", 1))
        held = (part_name(F.col(self.column)) == F.col("_part")) & (F.col("_of") == F.col("_folder"))
        return named.join(F.broadcast(current), held, "left_semi").select(self.schema.names)
