"""The best documents for every search item, by an exact weighted sum over shared terms.

Items are grouped into nodes of a hierarchy, and so are the documents of each block a task reads. A
node keeps the highest value of every term among its members, so the product of an item node and a
document node is an upper bound for every pair below them. Where it stays under the weakest k-th
score among the node's items, no pair of the two nodes can enter a result, and both whole batches are
skipped; other node pairs are split until single pairs are scored in integers.

Documents are first reduced to the terms that items hold. A scored 64th of them then gives k-th scores
to start from. It only helps to skip more: every document is searched.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelkit.llm.arrays import LOWER_VALUES, RollingHash, blocks, text_bytes, words
from funnelkit.llm.text import whole
from funnelkit.sources.storage import shared_dir

#: Items searched together have about so many bytes of text.
ITEM_BYTES = 8 << 20
#: Members of a hierarchy's lowest nodes, and nodes of one level under one node of the next.
ITEM_LEAF, DOC_LEAF, FANOUT = 8, 16, 16
#: Cells (documents times terms) of the table that a task holds for a block of documents.
CELLS = 1 << 21

#: Bytes that end a term: ASCII other than digits and letters.
BETWEEN = np.ones(256, bool)
BETWEEN[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False


def terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms (A-Z as a-z), one text after another, and the n + 1 borders between texts."""
    data, borders = text_bytes(texts)
    start, end, row = words(data, borders, BETWEEN)
    return RollingHash(data, LOWER_VALUES).of(start, end), np.searchsorted(row, np.arange(len(borders)))


class Items:
    """Items as counts of their terms; `ids` may repeat or be null."""

    def __init__(self, ids: list, texts: list[str | None]):
        hashes, borders = terms(pa.array(texts, pa.string()))
        self.terms, which = np.unique(hashes, return_inverse=True)
        counts = np.zeros((len(ids), len(self.terms)), np.int64)
        np.add.at(counts, (np.repeat(np.arange(len(ids)), np.diff(borders)), which), 1)
        order = alike(counts)
        self.ids, self.counts = [ids[i] for i in order], counts[order]


def alike(counts: np.ndarray) -> np.ndarray:
    """An order of rows that puts those next to each other that share common terms."""
    common = np.argsort(-(counts > 0).sum(0), kind="stable")[:32]
    return np.lexsort((counts[:, common[::-1]] > 0).T) if len(common) else np.arange(len(counts))


def maxima(rows: np.ndarray, size: int) -> np.ndarray:
    return np.maximum.reduceat(rows, np.arange(0, len(rows), size))


def _reduced(items):
    """Every document as its number of terms and the items' terms in it with their counts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = items.value.terms
        for block in blocks(batches, "text"):
            hashes, borders = terms(block.column("text"))
            at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
            held = known[at] == hashes
            row = np.repeat(np.arange(block.num_rows), np.diff(borders))[held]
            cell, count = np.unique(row * len(known) + at[held], return_counts=True)
            ends = pa.array(np.searchsorted(cell, np.arange(block.num_rows + 1) * len(known)), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [block.column("doc_id"), pa.array(np.diff(borders)), pa.ListArray.from_arrays(ends, pa.array(cell % len(known), pa.int32())),
                 pa.ListArray.from_arrays(ends, pa.array(count, pa.int32()))], ["doc_id", "length", "terms", "counts"])
    return run


def _holding(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents each term stands; -1: documents with a term, -2: all terms."""
    for batch in batches:
        length = batch.column("length").to_numpy()
        held, n = np.unique(batch.column("terms").flatten().to_numpy(), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array([-1, -2, *held], pa.int64()), pa.array([(length > 0).sum(), length.sum(), *n], pa.int64())], ["term", "n"])


class Search:
    """The k best documents of every item among those it has been shown."""

    def __init__(self, counts: np.ndarray, weights: np.ndarray, per_length: tuple[int, int], k: int, least: np.ndarray):
        self.counts, self.weights, self.k = counts, weights, k
        self.scale, self.total = per_length
        self.least = least.copy()  # no score below it can be among the k best
        self.scores: list[np.ndarray] = [np.zeros(0, np.int64)] * len(counts)
        self.docs: list[np.ndarray] = [np.zeros(0, np.int64)] * len(counts)
        self.leaves = maxima(counts, ITEM_LEAF).astype(float)
        self.held = [np.flatnonzero(x) for x in self.leaves]

    def values(self, length: np.ndarray, row: np.ndarray, term: np.ndarray, count: np.ndarray) -> np.ndarray:
        """What each term adds to each document's score, as a table."""
        table = np.zeros((len(length), len(self.weights)), np.int64)
        slow = 25 + 75 * length * self.scale // max(self.total, 1)
        table[row, term] = self.weights[term] * (1_000_000_000 * count // (1000 * count + 8 * slow[row]))
        return table

    def show(self, table: np.ndarray, names: np.ndarray) -> None:
        """Searches one block of documents; `names` says which ones they are, in the order that ties take."""
        order = alike(table)
        table, names = table[order], names[order]
        leaves = maxima(table, DOC_LEAF).astype(float)
        upper = maxima(leaves, FANOUT)
        weakest = np.minimum.reduceat(self.least, np.arange(0, len(self.least), ITEM_LEAF))
        # sums of doubles may be off in the last digits
        going = (maxima(self.leaves, FANOUT) @ upper.T) * (1 + 1e-9) >= maxima(-weakest, FANOUT)[:, None] * -1
        for above, doc in zip(*np.nonzero(going), strict=True):
            below = slice(doc * FANOUT, (doc + 1) * FANOUT)
            for item in range(above * FANOUT, min((above + 1) * FANOUT, len(self.leaves))):
                held = self.held[item]
                bound = leaves[below][:, held] @ self.leaves[item, held]
                members = slice(item * ITEM_LEAF, (item + 1) * ITEM_LEAF)
                near = np.flatnonzero((bound > 0) & (bound * (1 + 1e-9) >= self.least[members].min()))
                if len(near):
                    rows = (((doc * FANOUT + near) * DOC_LEAF)[:, None] + np.arange(DOC_LEAF)).ravel()
                    rows = rows[rows < len(table)]
                    self.score(members, table[np.ix_(rows, held)], held, names[rows])

    def score(self, members: slice, table: np.ndarray, held: np.ndarray, names: np.ndarray) -> None:
        scores = self.counts[members][:, held] @ table.T
        for item, found in enumerate(scores, members.start):
            good = found >= max(self.least[item], 1)
            if good.any():
                every, docs = np.append(self.scores[item], found[good]), np.append(self.docs[item], names[good])
                best = np.lexsort((docs, -every))[:self.k]
                self.scores[item], self.docs[item] = every[best], docs[best]
                if len(best) == self.k:
                    self.least[item] = max(self.least[item], every[best[-1]])


def _searched(shared, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, weights, per_length, least = shared.value
        search = Search(counts, weights, per_length, k, least)
        size = max(DOC_LEAF, CELLS // len(weights))
        for batch in batches:
            for begin in range(0, batch.num_rows, size):
                part = batch.slice(begin, size)
                held = part.column("terms")
                row = np.repeat(np.arange(part.num_rows), held.value_lengths().to_numpy())
                table = search.values(part.column("length").to_numpy(), row, held.flatten().to_numpy(), part.column("counts").flatten().to_numpy().astype(np.int64))
                search.show(table, part.column("doc_id").to_numpy())
        found = [len(x) for x in search.scores]
        yield pa.RecordBatch.from_arrays([pa.array(np.repeat(np.arange(len(found)), found)), pa.array(np.concatenate(search.docs)), pa.array(np.concatenate(search.scores))],
                                         ["item", "doc_id", "score"])
    return run


def _best(docs: DataFrame, items: Items, k: int) -> DataFrame:
    spark = docs.sparkSession
    share = spark.sparkContext.broadcast
    path = f"{shared_dir(spark)}/searched-{uuid.uuid4().hex}"
    docs.mapInArrow(_reduced(share(items)), "doc_id long, length long, terms array<int>, counts array<int>").write.parquet(path)
    reduced = spark.read.parquet(path)
    stands = dict(reduced.select("length", "terms").mapInArrow(_holding, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    n, total = stands.get(-1, 0), stands.get(-2, 0)
    weights = np.array([math.floor(1000 * math.log((2 * n + 2) / (2 * stands.get(t, 0) + 1))) for t in range(len(items.terms))], np.int64)

    def search(some: DataFrame, least: np.ndarray) -> DataFrame:
        shared = share((items.counts, weights, (n, total), least))
        found = some.mapInArrow(_searched(shared, k), "item long, doc_id long, score long")
        order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    least = np.zeros(len(items.ids), np.int64)
    for row in search(reduced.where(F.pmod(F.xxhash64("doc_id"), F.lit(64)) == 0), least).where(F.col("rank") == k).collect():
        least[row.item] = row.score
    return search(reduced, least)


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The `k` documents (doc_id, text) with the highest score above 0 for every item (item_id, text): item_id, rank, doc_id, score.

    Terms are runs of ASCII digits and letters (A-Z as a-z) and all characters beyond ASCII; null texts have
    none. With N documents that have terms, L terms in all of them and df documents holding a term, the term
    weighs w = floor(1000 * ln((2N + 2) / (2df + 1))) and adds w * (10^9 * tf div (1000 * tf + 8 * m)) each time the
    item names it, where m = 25 + 75 * n * N div L for a document of n terms. Equal scores go by doc_id. Repeated
    documents are ranked each by itself, and repeated items get a result each. Documents without an id are left out of
    results and counts. Items are searched in groups of bounded size.
    """
    documents = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), whole().alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = size // ITEM_BYTES + 1
    results = []
    for group in range(groups):
        some = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).select("item_id", "text").collect()
        found = Items([r.item_id for r in some], [r.text for r in some])
        if len(found.terms):
            names = items.sparkSession.createDataFrame(list(enumerate(found.ids)), f"item long, item_id {items.schema['item_id'].dataType.simpleString()}")
            results.append(_best(documents, found, k).join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score"))
    if not results:
        return items.select("item_id", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    return reduce(DataFrame.unionByName, results)


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents nearest to every benchmark item, for finding test passages in training text."""
    return best_documents(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
