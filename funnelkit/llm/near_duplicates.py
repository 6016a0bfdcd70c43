"""Near-duplicate groups by an exact join on word n-gram Jaccard similarity.

Each text's n-grams are put into one global order, rare ones first. Two texts as similar as asked
must share several n-grams near the front: at least k within each one's prefix, if prefixes are
k - 1 longer than the shortest safe length. Texts whose prefix promises many chance candidates get
a longer prefix and a higher k, so few false pairs are left to verify.

Groups of thousands of near copies are not expanded into all pairs. First every text under an
n-gram is tried with one leader only, the text with the fewest n-grams of its own, which most copies
resemble; verified links form components. Then only pairs whose
components differ are tried, which finds every link that could still join anything.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.llm.arrays import LOWER_VALUES, RollingHash, blocks, mix, text_bytes, words
from funnelkit.llm.text import whole
from funnelkit.sources.storage import shared_dir

SLOTS = 1 << 20
CHUNKS = 64
#: Shared n-grams asked for in a prefix, at most; also at most one for each hundred of a text, as every
#: further one lets in pairs that differ a little more before they are counted.
MOST_NEEDED = 8
#: Pairs up to this number (16 bytes each) are sent to the texts; more are joined by shuffling.
SMALL_PAIRS = 500_000
#: Pairs of one text that one task compares, about.
PARTNERS = 1000
#: Texts under one n-gram that a task pairs with as many others; more are split into parts, and each two parts meet in a task.
MOST_TOGETHER = 5000


def shingles(texts: pa.Array, size: int) -> list[np.ndarray]:
    """Hashes of every text's word n-grams, repeats included. A shorter text with words has one, its whole sequence."""
    data, borders = text_bytes(texts)
    start, end, row = words(data, borders)
    word = RollingHash(data, LOWER_VALUES).of(start, end)
    first = np.searchsorted(row, np.arange(len(borders)))
    state = np.zeros(len(word), np.uint64)
    left = first[row + 1] - np.arange(len(word))
    for k in range(size):
        later = np.append(word[k:], np.zeros(min(k, len(word)), np.uint64))
        state = np.where(left > k, mix(state * np.uint64(0x9E3779B97F4A7C15) + later), state)
    last = np.maximum(first[1:] - size + 1, np.minimum(first[:-1] + 1, first[1:]))
    return [state[a:b] for a, b in zip(first[:-1], last, strict=True)]


def distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])[:len(values)]]


def slot_classes(docs: DataFrame, size: int) -> np.ndarray:
    """How much commoner than chance each of SLOTS n-gram slots is: 0 for rare ones, then a power of two.

    Counts cover every text. The result has one byte per slot whatever the corpus.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(SLOTS, np.int64)
        for block in blocks(batches, "text"):
            for grams in shingles(block.column("text"), size):
                np.add.at(total, (distinct(grams) & np.uint64(SLOTS - 1)).astype(np.int64), 1)
        parts = [x.tobytes() for x in np.split(total, CHUNKS)]
        yield pa.RecordBatch.from_arrays([pa.array(range(CHUNKS), pa.int32()), pa.array(parts)], ["chunk", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                total[chunk] = total.get(chunk, 0) + np.frombuffer(counts.as_buffer(), np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(total, pa.int32()), pa.array([x.tobytes() for x in total.values()], pa.binary())], ["chunk", "counts"])

    shape = "chunk int, counts binary"
    rows = docs.select("text").mapInArrow(count, shape).repartition("chunk").mapInArrow(add, shape).collect()
    counts = np.concatenate([np.frombuffer(r.counts, np.int64) for r in sorted(rows)]) if rows else np.zeros(SLOTS, np.int64)
    noise = 3 * np.sqrt(max(counts.mean(), 1))
    return np.clip(1 + np.log2(np.maximum(counts - counts.mean(), 1) / noise), 0, 15).astype(np.uint8)


def needed(n: int, percent: int) -> int:
    """Fewest n-grams that a text with n of them shares with a partner."""
    return -(-percent * n // 100)


def _prefixes(size: int, percent: int, classes):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = classes.value
        for block in blocks(batches, "text"):
            grams, facts = [], []
            for state in shingles(block.column("text"), size):
                rank = common[(state & np.uint64(SLOTS - 1)).astype(np.int64)].astype(np.uint64)
                ordered = distinct((rank << np.uint64(60)) | (state >> np.uint64(4)))
                n = len(ordered)
                base = n - needed(n, percent) + 1
                cost = (1 << (ordered[:base] >> np.uint64(60)).astype(np.int64)).sum() if n else 0
                match = max(1, min(MOST_NEEDED, n // 100, int(np.log2(cost + 1)) + 1))
                facts.append((match, n, int(np.searchsorted(ordered, np.uint64(1 << 60)))))
                grams.append(ordered[:min(n, base + match - 1)].view(np.int64))
            borders = np.cumsum([0, *map(len, grams)])
            matches, n, rare = np.array(facts).T
            yield pa.RecordBatch.from_arrays(
                [block.column("text_id"), pa.array(matches), pa.array(n), pa.array(rare),
                 pa.ListArray.from_arrays(pa.array(borders, pa.int32()), pa.array(np.concatenate(grams)))],
                ["text_id", "matches", "n", "rare", "grams"])
    return run


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose n-gram stands in another row too, from rows sorted by n-gram."""
    held, known = None, False
    for batch in filter(len, batches):
        rows = batch if held is None else pa.concat_batches([held, batch])
        gram = rows.column("gram").to_numpy()
        same = gram[1:] == gram[:-1]
        before = np.append(known, same)
        yield rows.filter(pa.array(np.append((before[:-1] | same), False)))
        held, known = rows.slice(len(rows) - 1), bool(before[-1])
    if known:
        yield held


def _pairs(batches: Iterator[pa.RecordBatch], leaders: bool, percent: int) -> Iterator[pa.RecordBatch]:
    """Pairs of texts under one n-gram, from rows sorted by n-gram, parts and group: with the first text, or between groups.

    A pair must still be able to share enough from this n-gram on, given both sizes and places. So a
    text full of n-grams of its own, which stand first, meets nobody.
    """
    def emit(a: np.ndarray, b: np.ndarray, rows: dict) -> pa.RecordBatch:
        need = np.minimum(rows["matches"][a], rows["matches"][b])
        n = rows["n"]
        share = -(-percent * (n[a] + n[b]) // (100 + percent))
        near = np.minimum(n[a] - rows["place"][a], n[b] - rows["place"][b]) > share - need
        if not leaders:  # two parts that meet do not pair their own texts again
            near &= (rows["one"][a] == rows["other"][a]) | (rows["part"][a] != rows["part"][b])
        x, y = rows["text_id"][a[near]], rows["text_id"][b[near]]
        return pa.RecordBatch.from_arrays([pa.array(np.minimum(x, y)), pa.array(np.maximum(x, y)), pa.array(need[near])], ["a", "b", "need"])

    keys = ["gram"] if leaders else ["gram", "one", "other"]
    names = [*keys, *([] if leaders else ["part"]), "group", "text_id", "matches", "n", "place"]
    held = None
    for batch in batches:
        rows = {k: batch.column(k).to_numpy() for k in names}
        if held is not None:
            rows = {k: np.append(held[k], rows[k]) for k in names}
        gram = rows["gram"]
        first = np.flatnonzero(np.append(True, np.any([rows[k][1:] != rows[k][:-1] for k in keys], axis=0))[:len(gram)])
        size = np.diff(np.append(first, len(gram)))
        if leaders:
            lead = np.repeat(first, size)
            other = np.flatnonzero(lead != np.arange(len(gram)))
            yield emit(lead[other], other, rows)
            held = {k: v[first[-1:]] for k, v in rows.items()}
            continue
        for a, n in zip(first[:-1][size[:-1] > 1], size[:-1][size[:-1] > 1], strict=True):
            yield from _between(a, n, rows, emit)
        held = {k: v[first[-1]:] for k, v in rows.items()} if len(first) else None
    if held is not None and not leaders:
        yield from _between(0, len(held["gram"]), held, emit)


def _between(begin: int, n: int, rows: dict, emit) -> Iterator[pa.RecordBatch]:
    """Pairs of each row with all rows of later groups, a few rows at a time."""
    group = rows["group"][begin:begin + n]
    following = np.searchsorted(group, group, "right")
    count = n - following
    for part in np.split(np.arange(n), np.flatnonzero(np.diff(np.cumsum(count) // 1_000_000)) + 1):
        if (total := count[part].sum()):
            later = np.arange(total) - np.repeat(np.cumsum(count[part]) - count[part], count[part]) + np.repeat(following[part], count[part])
            yield emit(begin + np.repeat(part, count[part]), begin + later, rows)


def in_parts(rows: DataFrame) -> DataFrame:
    """Rows of each n-gram for pairing in Spark partitions of bounded size: `part` is a row's own, `one` and `other` those that meet.

    An n-gram of up to MOST_TOGETHER texts has one part, which meets itself.
    """
    busy = rows.groupBy("gram").count().where(F.col("count") > MOST_TOGETHER).select(
        "gram", F.ceil(F.col("count") / MOST_TOGETHER).cast("int").alias("parts")).checkpoint()
    dealt = rows.join(F.broadcast(busy) if busy.count() <= SMALL_PAIRS else busy, "gram", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("text_id"), "parts").cast("int"))
    meets = dealt.select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("with"))
    keys = ["gram", "one", "other"]
    return (meets.withColumns({"one": F.least("part", "with"), "other": F.greatest("part", "with")})
            .repartition(*keys).sortWithinPartitions(*keys, "group", "text_id").select(*keys, "part", "group", "text_id", "matches", "n", "place"))


def _similar(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(iter([batch]), "text_a"):
                one, other = (shingles(block.column(c), size) for c in ("text_a", "text_b"))
                linked = []
                for x, y in zip(map(distinct, one), map(distinct, other), strict=True):
                    both = np.sort(np.append(x, y))
                    shared = int((both[1:] == both[:-1]).sum())
                    linked.append(shared > 0 and 100 * shared >= percent * (len(both) - shared))
                yield block.select(["a", "b"]).filter(pa.array(linked))
    return run


def verified(texts: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) of text ids whose n-gram sets are similar enough.

    A text is sent once for up to PARTNERS of its pairs, whatever number of rows repeat it. Texts with
    more partners stand first in their pairs, which are dealt over several tasks.
    """
    pairs = pairs.checkpoint()
    few = F.broadcast if pairs.count() <= SMALL_PAIRS else (lambda x: x)
    busy = pairs.select(F.explode(F.array("a", "b")).alias("id")).groupBy("id").count().where(F.col("count") > PARTNERS)
    ranked = (pairs.join(busy.select(F.col("id").alias("a"), F.col("count").alias("of_a")), "a", "left")
              .join(busy.select(F.col("id").alias("b"), F.col("count").alias("of_b")), "b", "left").fillna(0, ["of_a", "of_b"]))
    swap = F.col("of_b") > F.col("of_a")
    dealt = ranked.select(
        F.when(swap, F.col("b")).otherwise(F.col("a")).alias("a"), F.when(swap, F.col("a")).otherwise(F.col("b")).alias("b"),
        F.ceil(F.greatest("of_a", "of_b", F.lit(1)) / PARTNERS).alias("parts"),
    ).select("a", "b", F.pmod(F.xxhash64("b"), "parts").alias("part")).checkpoint()
    first = (texts.select(F.col("text_id").alias("a"), F.col("text").alias("text_a"))
             .join(few(dealt.select("a", "part").distinct()), "a").dropDuplicates(["a", "part"]))
    second = texts.select(F.col("text_id").alias("b"), F.col("text").alias("text_b")).join(few(dealt.select("b").distinct()), "b").dropDuplicates(["b"])
    both = first.join(few(dealt), ["a", "part"]).join(second, "b")
    return both.select("a", "b", "text_a", "text_b").mapInArrow(_similar(size, percent), "a long, b long").checkpoint()


def components(links: DataFrame) -> DataFrame:
    """text_id and group (the smallest id reachable) of every id in the links (a, b).

    Each round takes the smallest group among neighbours and then the group's own group, so long
    chains shorten fast; it ends with a round that changes nothing.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    groups = both.groupBy(F.col("a").alias("text_id")).agg(F.least(F.min("b"), F.col("text_id")).alias("group")).checkpoint()
    while True:
        near = both.join(groups.withColumnRenamed("text_id", "b"), "b").groupBy(F.col("a").alias("text_id")).agg(F.min("group").alias("near"))
        lower = groups.join(near, "text_id").select("text_id", F.least("group", "near").alias("next"), "group")
        jump = groups.select(F.col("text_id").alias("next"), F.col("group").alias("far"))
        moved = lower.join(jump, "next").select("text_id", F.least("next", "far").alias("next"), "group").checkpoint()
        groups = moved.select("text_id", F.col("next").alias("group"))
        if moved.where("next <> group").isEmpty():
            return groups


def group_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, id_column: str = "doc_id") -> DataFrame:
    """One row per row of `docs` (an id, text): the id, text_id, n_shingles, component_id and leads.

    Texts link when their sets of `size`-word n-grams (A-Z in lower case) have a Jaccard similarity
    of at least `percent` / 100. component_id is the smallest id reachable over links, the row's own
    included; `leads` is true for the row that stands for its component (for each copy, if the row is
    repeated). A text with fewer words has one n-gram, all its words. One without words, or a null
    text, has none, links with nothing and leads. Null ids come after all others.
    """
    shared_dir(docs.sparkSession)
    texts = docs.select(F.xxhash64(whole()).alias("text_id"), "text")
    classes = docs.sparkSession.sparkContext.broadcast(slot_classes(docs, size))
    prefixes = (texts.mapInArrow(_prefixes(size, percent, classes), "text_id long, matches long, n long, rare long, grams array<long>")
                .dropDuplicates(["text_id"]).select("text_id", "matches", "n", F.col("rare").alias("group"), F.posexplode("grams").alias("place", "gram")))

    def by_gram(rows: DataFrame) -> DataFrame:
        return rows.repartition("gram").sortWithinPartitions("gram", "group", "text_id").select("gram", "group", "text_id", "matches", "n", "place")

    def candidates(ordered: DataFrame, leaders: bool) -> DataFrame:
        found = ordered.mapInArrow(lambda batches: _pairs(batches, leaders, percent), "a long, b long, need long")
        return found.groupBy("a", "b", "need").count().where("count >= need").select("a", "b")

    # most n-grams stand in one text only; a checkpoint keeps partitions and their order
    shared = by_gram(prefixes).mapInArrow(_shared, "gram long, group long, text_id long, matches long, n long, place int").checkpoint()
    first = verified(texts, candidates(shared, True), size, percent)
    groups = components(first)
    known = shared.drop("group").join(groups, "text_id", "left").withColumn("group", F.coalesce("group", "text_id"))
    second = verified(texts, candidates(in_parts(known), False), size, percent)
    groups = components(first.unionByName(second))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            n = [len(distinct(x)) for x in shingles(block.column("text"), size)]
            yield pa.RecordBatch.from_arrays([block.column("id"), block.column("text_id"), pa.array(n, pa.int64())], ["id", "text_id", "n_shingles"])

    id_type = docs.schema[id_column].dataType.simpleString()
    rows = (docs.select(F.col(id_column).alias("id"), F.xxhash64(whole()).alias("text_id"), "text")
            .mapInArrow(count, f"id {id_type}, text_id long, n_shingles long").join(groups, "text_id", "left")
            .withColumn("group", F.when(F.col("n_shingles") > 0, F.coalesce("group", "text_id"))).checkpoint())
    place = F.struct(F.col("id").isNull().alias("last"), "id", "text_id")
    heads = rows.where("group IS NOT NULL").groupBy("group").agg(F.min(place).alias("head"))
    alone = F.col("group").isNull()
    return rows.join(heads, "group", "left").select(
        F.col("id").alias(id_column), "text_id", "n_shingles", F.when(alone, F.col("id")).otherwise(F.col("head.id")).alias("component_id"),
        (alone | (F.col("head") == place)).alias("leads"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's near-duplicate group, by four-word n-grams and a similarity of 0.85."""
    groups = group_near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), 4, 85)
    return groups.select("doc_id", "n_shingles", "component_id")
