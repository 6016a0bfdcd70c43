"""Phrases whose words stand together more often than chance, mined per language.

A phrase of k words is a pair: its first k - 1 words, which are a phrase already known to be frequent,
and one more word. Frequent words get ids by falling frequency, and so do frequent pairs, which then
serve as first parts of the next length. Pairs of ids are counted in square tiles: a tile that fills up
is a dense array addressed by the two ids, the many thin ones are sorted lists of pairs with counts.

At most MOST_RANKED words or phrases of a length have such short ids, as every task holds their table.
Any others go by a 64-bit hash of their words and are counted by sorting, so none is lost.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelkit.llm.arrays import RollingHash, blocks, mix, text_bytes, words
from funnelkit.sources.storage import shared_dir

MOST_RANKED = 1 << 18
LONGEST = 5
#: Ids on each side of a tile, as a power of two, and how many pairs make one dense.
TILE_BITS, DENSE = 9, 1 << 15
#: Pairs gathered before they are sorted into tiles, and distinct thin pairs held by a task.
GATHERED, HELD = 1 << 20, 1 << 22

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
ENDS_PIECE = np.zeros(256, bool)
ENDS_PIECE[list(b".,;:!?\n\v\f\r")] = True
ENDS_WORD = ENDS_PIECE.copy()
ENDS_WORD[list(b" \t")] = True
PAIR = "first long, second long, n long"


def pair_keys(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return mix(first.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + mix(second.view(np.uint64)))


class Words:
    """The words of a block of texts: lower-case bytes, borders, rows, and keys that differ between languages."""

    def __init__(self, block: pa.RecordBatch):
        data, self.borders = text_bytes(block.column("text"))
        self.data = LOWER[data]
        self.start, self.end, self.row = words(self.data, self.borders, ENDS_WORD)
        lang = block.column("lang").dictionary_encode()
        names, name_borders = text_bytes(lang.dictionary)
        salt = mix(RollingHash(names).of(name_borders[:-1], name_borders[1:]))  # else 'es' in en would equal 'en' in es
        self.keys = mix(RollingHash(self.data).of(self.start, self.end) + salt[lang.indices.to_numpy()][self.row])
        ended = np.append(0, np.cumsum(ENDS_PIECE[self.data]))
        self.opens = np.ones(len(self.start), bool)
        self.opens[1:] = (ended[self.start[1:]] > ended[self.end[:-1]]) | (self.row[1:] != self.row[:-1])

    def texts(self, which: np.ndarray) -> pa.Array:
        size = self.end[which] - self.start[which]
        offsets = np.append(0, np.cumsum(size))
        at = np.arange(offsets[-1]) + np.repeat(self.start[which] - offsets[:-1], size)
        return pa.Array.from_buffers(pa.string(), len(which), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(self.data[at])])


class Ranks:
    """Short ids, from 1 on, of the most frequent keys. Other keys have id 0 if none of them is frequent, else a negative hash."""

    def __init__(self, keys: np.ndarray, complete: bool):
        order = np.argsort(keys)
        self.keys, self.ranks, self.complete = keys[order], order + 1, complete

    def ids(self, keys: np.ndarray) -> np.ndarray:
        if not len(self.keys):
            return np.zeros(len(keys), np.int64)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        other = 0 if self.complete else -(keys >> np.uint64(1)).astype(np.int64) - 1
        return np.where(self.keys[at] == keys, self.ranks[at], other)


class Tally:
    """Counts pairs of ids within bounded memory; what it puts out may name a pair several times."""

    def __init__(self):
        self.waiting: list[tuple[np.ndarray, np.ndarray]] = []
        self.gathered = self.held = 0
        self.thin: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, first: np.ndarray, second: np.ndarray) -> Iterator[pa.RecordBatch]:
        self.waiting.append((first, second))
        self.gathered += len(first)
        if self.gathered >= GATHERED:
            yield from self.sort()

    def sort(self) -> Iterator[pa.RecordBatch]:
        """Deals the gathered pairs to dense tiles, thin tiles, and pairs without short ids."""
        if not self.waiting:
            return
        first, second = (np.concatenate(x) for x in zip(*self.waiting, strict=True))
        self.waiting, self.gathered = [], 0
        short = (first > 0) & (second > 0)
        if not short.all():
            a, b = first[~short], second[~short]
            _, at, n = np.unique(pair_keys(a, b), return_index=True, return_counts=True)
            yield self.rows(a[at], b[at], n)
            first, second = first[short], second[short]
        side = (MOST_RANKED >> TILE_BITS) + 1
        tile = (first >> TILE_BITS) * side + (second >> TILE_BITS)
        dense = np.bincount(tile, minlength=side * side) >= DENSE
        full = dense[tile]
        place = np.cumsum(dense) - 1
        low = (1 << TILE_BITS) - 1
        cell = (place[tile[full]] << 2 * TILE_BITS) | ((first[full] & low) << TILE_BITS) | (second[full] & low)
        counts = np.bincount(cell)
        found = np.flatnonzero(counts)
        of = np.flatnonzero(dense)[found >> 2 * TILE_BITS]
        self.keep(((of // side << TILE_BITS) | (found >> TILE_BITS & low)) << 32 | (of % side << TILE_BITS) | (found & low), counts[found])
        self.keep(*np.unique(first[~full] << 32 | second[~full], return_counts=True))
        if self.held > HELD:
            yield from self.flush()

    def keep(self, packed: np.ndarray, n: np.ndarray) -> None:
        self.thin.append((packed, n))
        self.held += len(packed)

    def flush(self) -> Iterator[pa.RecordBatch]:
        if self.thin:
            packed, n = (np.concatenate(x) for x in zip(*self.thin, strict=True))
            self.thin, self.held = [], 0
            order = np.argsort(packed, kind="stable")
            packed, n = packed[order], n[order]
            begin = np.flatnonzero(np.append(True, packed[1:] != packed[:-1])[:len(packed)])
            total = np.add.reduceat(n, begin) if len(begin) else n
            yield self.rows(packed[begin] >> 32, packed[begin] & 0xFFFFFFFF, total)

    @staticmethod
    def rows(first: np.ndarray, second: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(first), pa.array(second), pa.array(n)], ["first", "second", "n"])


def _counted_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in blocks(batches, "text"):
        found = Words(block)
        keys, at, n = np.unique(found.keys, return_index=True, return_counts=True)
        yield pa.RecordBatch.from_arrays([block.column("lang").take(pa.array(found.row[at])), found.texts(at), pa.array(keys.view(np.int64)), pa.array(n)],
                                         ["lang", "word", "key", "n"])


def _encoded(ranks):
    """Every text as the ids of its words; a 0 stands before each piece and for each word that is not frequent."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            found = Words(block)
            place = np.arange(len(found.start)) + np.cumsum(found.opens)
            ids = np.zeros(len(place) + found.opens.sum(), np.int64)
            ids[place] = ranks.value.ids(found.keys)
            first = np.searchsorted(found.row, np.arange(len(found.borders)))
            borders = first + np.append(0, np.cumsum(found.opens))[first]
            yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array(borders, pa.int32()), pa.array(ids))], ["ids"])
    return run


def _longer(tables):
    """Counts each frequent phrase together with the word after it; `tables` has the ranks of all lengths between."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tally = Tally()
        for batch in batches:
            ids = np.append(batch.column("ids").flatten().to_numpy(), np.zeros(LONGEST, np.int64))
            for begin in range(0, len(ids) - LONGEST, GATHERED):
                part = ids[begin:begin + GATHERED + LONGEST]
                at = np.flatnonzero(part[:-LONGEST])
                phrase = part[at]
                for length, table in enumerate([*tables.value, None], 1):
                    after = part[at + length]
                    going = after != 0
                    at, phrase, after = at[going], phrase[going], after[going]
                    if table is None:
                        yield from tally.add(phrase, after)
                        break
                    phrase = table.ids(pair_keys(phrase, after))
                    at, phrase = at[phrase != 0], phrase[phrase != 0]
        yield from tally.sort()
        yield from tally.flush()
    return run


def ranked(frequent: DataFrame, key, most: int) -> Ranks:
    """Ranks of the `most` most frequent rows; `key` makes their keys from the collected columns."""
    top = frequent.orderBy(F.desc("n"), *[c for c in frequent.columns if c != "n"]).limit(most + 1).toPandas()
    return Ranks(key(top[:most]), len(top) <= most)


def _named(table):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = table.value.ids(pair_keys(batch.column("first").to_numpy(), batch.column("second").to_numpy()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(ids)], [*batch.schema.names, "id"])
    return run


def frequent_phrases(docs: DataFrame, least: int, most_ranked: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Phrases of 1 to LONGEST words found `least` times or more (word ids, n), the frequent words (id, lang, word), and all words per language."""
    spark = docs.sparkSession
    folder = f"{shared_dir(spark)}/phrases-{uuid.uuid4().hex}"
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    share = spark.sparkContext.broadcast
    counted = texts.mapInArrow(_counted_words, "lang string, word string, key long, n long").groupBy("lang", "word", "key").agg(F.sum("n").alias("n"))
    counted.write.parquet(f"{folder}/words")
    counted = spark.read.parquet(f"{folder}/words")
    common = counted.where(F.col("n") >= least)
    ranks = share(ranked(common.select("key", "n"), lambda top: top["key"].to_numpy(np.int64).view(np.uint64), most_ranked))
    texts.mapInArrow(_encoded(ranks), "ids array<long>").write.option("compression", "zstd").parquet(f"{folder}/ids")
    encoded = spark.read.parquet(f"{folder}/ids")

    def word_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = ranks.value.ids(batch.column("key").to_numpy().view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(ids), *batch.columns], ["id", *batch.schema.names])

    vocabulary = common.mapInArrow(word_ids, "id long, lang string, word string, key long, n long").checkpoint()
    shorter = vocabulary.select("id", F.array("id").alias("words"), "n")
    phrases, tables = [shorter], []
    for _ in range(2, LONGEST + 1):
        pairs = encoded.mapInArrow(_longer(share(tables)), PAIR)
        frequent = pairs.groupBy("first", "second").agg(F.sum("n").alias("n")).where(F.col("n") >= least).checkpoint()
        table = ranked(frequent, lambda top: pair_keys(top["first"].to_numpy(np.int64), top["second"].to_numpy(np.int64)), most_ranked)
        tables = [*tables, table]
        named = frequent.mapInArrow(_named(share(table)), f"{PAIR}, id long")
        shorter = named.join(shorter.select(F.col("id").alias("first"), "words"), "first").select(
            "id", F.concat("words", F.array("second")).alias("words"), "n").checkpoint()
        phrases.append(shorter)
    every = reduce(DataFrame.unionByName, phrases).select("words", "n")
    return every, vocabulary.select("id", "lang", "word"), counted.groupBy("lang").agg(F.sum("n").alias("total"))


def association(a: Column, n: Column, left: Column, right: Column) -> Column:
    """floor(1000 * a * n / (left * right)), exact beyond 64 bits."""
    wide = lambda x: x.cast("decimal(19,0)")
    return F.call_function("div", F.lit(1000).cast("decimal(4,0)") * wide(a) * wide(n), wide(left) * wide(right))


def collocations(docs: DataFrame, least: int = 100, most: int = 2000, most_ranked: int = MOST_RANKED) -> DataFrame:
    """The `most` strongest phrases of each language: lang, rank, phrase, a, l, r, n and score.

    `docs` has text and lang; a null text is empty, a null language is `und`. Words are lower-cased (A-Z)
    and phrases of 2 to 5 words never cross . , ; : ! ? or a line end. a counts the phrase, n all words of the
    language, l and r the two parts at the cut with the lowest score 1000 * a * n / (l * r), the first such.
    A phrase found fewer than `least` times, or never outside a longer such phrase, is left out. Ties go to
    the more frequent, then the first by its bytes. Repeated rows count each time.
    """
    every, vocabulary, totals = frequent_phrases(docs, least, most_ranked)
    several = every.where(F.size("words") > 1)
    part = lambda name, words: every.select(F.col("words").alias(words), F.col("n").alias(name))
    cuts = several.select("words", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k")).select(
        "*", F.slice("words", F.lit(1), F.col("k")).alias("before"), F.slice("words", F.col("k") + 1, F.size("words") - F.col("k")).alias("after"))
    langs = vocabulary.select(F.col("id").alias("opening"), "lang")
    scored = (cuts.join(part("l", "before"), "before").join(part("r", "after"), "after").withColumn("opening", F.get("words", F.lit(0)))
              .join(langs, "opening").join(totals, "lang").withColumn("score", association(F.col("a"), F.col("total"), F.col("l"), F.col("r")))
              .groupBy("lang", "words", "a", F.col("total").alias("n")).agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))
    inner = F.array(F.slice("words", F.lit(1), F.size("words") - 1), F.slice("words", F.lit(2), F.size("words") - 1))
    # a phrase within a longer one is at least as frequent, so one that is always inside is always inside one a word longer
    covering = several.where(F.size("words") > 2).select(F.explode(inner).alias("words"), "n").groupBy("words").agg(F.max("n").alias("longer"))
    kept = scored.join(covering, "words", "left").where("longer IS NULL OR longer < a")
    strength = [F.desc("cut.score"), F.desc("a")]
    best = kept.withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*strength))).where(F.col("place") <= most).drop("longer", "place").checkpoint()
    spelled = (best.select("words", F.posexplode("words").alias("at", "id")).join(vocabulary.drop("lang"), "id").groupBy("words")
               .agg(F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ").alias("phrase")))
    order = Window.partitionBy("lang").orderBy(*strength, "phrase")
    return best.join(spelled, "words").withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= most).select(
        "lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of each language of the documents."""
    return collocations(spark.read.parquet(f"{folder}/documents.parquet"))
