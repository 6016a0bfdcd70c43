"""Toxicity scores from FTRL-proximal logistic regression over hashed word n-grams.

Features are whether a text holds a word, a pair of neighbouring words or a pair with one word
between, hashed into a fixed table. Training reads labelled texts one by one with a learning rate
per feature; the L1 penalty leaves few weights other than zero, and only those are sent around.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.llm.arrays import LOWER_VALUES, RollingHash, blocks, mix, text_bytes, words

SLOTS = 1 << 20
BIAS = SLOTS


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and slot of every word, word pair and skip pair, repeats included. Case is ignored for A-Z."""
    data, borders = text_bytes(texts)
    start, end, row = words(data, borders)
    word = RollingHash(data, LOWER_VALUES).of(start, end)
    rows, slots = [row], [word]
    for gap, salt in ((1, 0x5851F42D4C957F2D), (2, 0x14057B7EF767814F)):
        inside = row[gap:] == row[:-gap] if len(row) > gap else np.zeros(0, bool)
        rows.append(row[gap:][inside])
        slots.append(mix(word[:-gap] * np.uint64(salt) + word[gap:])[inside] if len(row) > gap else word[:0])
    return np.concatenate(rows), (np.concatenate(slots) & np.uint64(SLOTS - 1)).astype(np.int64)


class Ftrl:
    """Per-coordinate FTRL-proximal state; weights follow from it when needed."""

    def __init__(self, alpha: float = 1.0, beta: float = 1.0, l1: float = 6.0, l2: float = 0.0):
        self.alpha, self.beta, self.l1, self.l2 = alpha, beta, l1, l2
        self.z, self.n = np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)

    def weights(self, at: np.ndarray) -> np.ndarray:
        z = self.z[at]
        shrunk = np.sign(z) * np.maximum(np.abs(z) - np.where(at == BIAS, 0, self.l1), 0)
        return -shrunk / ((self.beta + np.sqrt(self.n[at])) / self.alpha + self.l2)

    def learn(self, at: np.ndarray, label: int) -> None:
        w = self.weights(at)
        slope = 1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label
        n = self.n[at]
        self.z[at] += slope - (np.sqrt(n + slope * slope) - np.sqrt(n)) / self.alpha * w
        self.n[at] = n + slope * slope


def train(labelled: DataFrame, passes: int = 3) -> dict[int, float]:
    """Weights other than zero by slot, from rows (text, label 0 or 1) in the order of `place`.

    Features are made in parallel. One task then learns from them, as the method is sequential; it
    holds every row's slots (about 6 KB), so callers bound the number of rows.
    """
    def prepare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            row, slot = features(block.column("text"))
            pairs = np.unique(row * SLOTS + slot)
            ends = np.searchsorted(pairs, np.arange(len(block) + 1) * SLOTS)
            slots = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array((pairs % SLOTS).astype(np.int32)))
            yield pa.RecordBatch.from_arrays([block.column("place"), block.column("label"), slots], ["place", "label", "slots"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = [(np.append(slots.values.to_numpy(), BIAS), label.as_py())
                for batch in batches for slots, label in zip(batch.column("slots"), batch.column("label"), strict=True)]
        model = Ftrl()
        for _ in range(passes):
            for slots, label in rows:
                model.learn(slots, label)
        weight = model.weights(np.arange(SLOTS + 1))
        at = np.flatnonzero(weight)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(weight[at])], ["slot", "weight"])

    prepared = labelled.select("place", "label", "text").mapInArrow(prepare, "place long, label int, slots array<int>")
    return {r.slot: r.weight for r in prepared.repartition(1).sortWithinPartitions("place").mapInArrow(learn, "slot long, weight double").collect()}


def add_scores(docs: DataFrame, weights: dict[int, float]) -> DataFrame:
    """doc_id and `score` (0 to 1, higher: likelier toxic) of every row; null and empty texts get the base rate."""
    table = docs.sparkSession.sparkContext.broadcast((np.array(list(weights), np.int64), np.array(list(weights.values()))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight = np.zeros(SLOTS + 1)
        weight[table.value[0]] = table.value[1]
        for block in blocks(batches, "text"):
            row, slot = features(block.column("text"))
            used = weight[slot] != 0
            pairs = np.unique(row[used] * SLOTS + slot[used])
            total = weight[BIAS] + np.bincount(pairs // SLOTS, weight[pairs % SLOTS], len(block))
            yield pa.RecordBatch.from_arrays([block.column("doc_id"), pa.array(1 / (1 + np.exp(-np.clip(total, -35, 35))))], ["doc_id", "score"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the fifth of ids that never teaches the model."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def score_toxicity(docs: DataFrame, labels: DataFrame, fit_rows: int = 20_000, passes: int = 3) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from a score of 0.5) for every row of `docs` (doc_id, text).

    Learns in `passes` passes from at most `fit_rows` rows of `labels` (doc_id, toxic), chosen by a
    hash of the id, and never from held-out ids. Null ids and labels teach nothing; without labels every score is 0.5.
    """
    chosen = (labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").where(~held_out())
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
              .withColumn("place", F.xxhash64("doc_id")).orderBy("place", "doc_id").limit(fit_rows))
    weights = train(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), passes)
    return add_scores(docs, weights).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled ones that are not held out."""
    return score_toxicity(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
