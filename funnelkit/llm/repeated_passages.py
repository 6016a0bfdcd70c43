"""Removal of long byte strings that occur more than once in a corpus.

A suffix array over the whole corpus would answer which 200-byte strings repeat, but
it fits in no task. Two steps make it small and local:

1. Every 200-byte window is named after the smallest hash among its 73-byte grams.
   Equal windows have equal names, and about one byte in 65 starts a new name, so a
   count over names finds the few stretches where anything can repeat at all.
2. Stretches that share a name but differ somewhere are sorted as suffixes, one bucket
   of names at a time. Within a bucket, suffixes are split by their first bytes, and
   long ties are settled by ranks computed beforehand for a difference-cover sample:
   for any two positions some small shift puts both on sampled positions, so a tie of
   any length costs one comparison.

Identical stretches are counted before they are sent anywhere, so a passage copied into
a third of all documents costs one suffix-sorted stretch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.llm.arrays import BYTE_VALUES, RollingHash, blocks, mix, pair_ranks, text_bytes
from funnelkit.sources.storage import shared_dir

GRAM = 73
#: Hashes carry their place in the low bits; longer texts are named in pieces.
PLACES = 1 << 22
#: A name with more different stretches than this is settled by counting window hashes.
MOST_ALIKE = 2000
#: Bytes of stretches after which a task sorts what it holds.
BUCKET_BYTES = 1 << 19
#: Difference cover of the integers modulo 16: every difference of residues occurs in it.
PERIOD = 16
COVER = np.array([0, 1, 2, 5, 8])
#: SHIFT[a, b]: smallest shift that puts residues a and b both into the cover.
SHIFT = np.array([[next(d for d in range(PERIOD) if (a + d) % PERIOD in COVER and (b + d) % PERIOD in COVER)
                   for b in range(PERIOD)] for a in range(PERIOD)])

STRETCH = "doc long, row long, start long, width long, name long, content long"


def stretches(data: np.ndarray, borders: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Runs of consecutive windows whose smallest gram hash stands at the same place.

    Returns each run's row, first window start, number of windows, name and a hash of its bytes.
    """
    if len(data) > PLACES:
        parts = [(s, data[s:s + PLACES]) for s in range(0, len(data) - length + 1, PLACES - length + 1)]
        found = [(s, *stretches(part, np.clip(borders - s, 0, len(part)), length)) for s, part in parts]
        return tuple(np.concatenate([f[0] + f[k] if k == 2 else f[k] for f in found]) for k in range(1, 6))
    reach = length - GRAM + 1
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    rolling = RollingHash(data)
    grams = rolling.each(GRAM)
    least = (grams & ~np.uint64(PLACES - 1)) | np.arange(len(grams), dtype=np.uint64)
    have = 1
    while have < reach:
        step = min(have, reach - have)
        least = np.minimum(least[:-step], least[step:])
        have += step
    inner = np.clip(np.concatenate([borders[:-1], borders[1:] - length + 1]), 0, len(least))
    cut = np.unique(np.concatenate([np.flatnonzero(least[1:] != least[:-1]) + 1, inner, [0, len(least)]]))
    begin, end = cut[:-1], cut[1:]
    row = np.searchsorted(borders, begin, "right") - 1
    inside = begin + length <= borders[row + 1]
    begin, end, row = begin[inside], end[inside], row[inside]
    name = grams[(least[begin] & np.uint64(PLACES - 1)).astype(np.int64)]
    return row, begin, end - begin, name.view(np.int64), rolling.of(begin, end - 1 + length).view(np.int64)


def _name_stretches(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            data, borders = text_bytes(block.column("text"))
            row, start, width, name, content = stretches(data, borders, length)
            yield pa.RecordBatch.from_arrays(
                [block.column("doc").take(pa.array(row)), block.column("row").take(pa.array(row)),
                 pa.array(start - borders[row]), pa.array(width), pa.array(name), pa.array(content)],
                ["doc", "row", "start", "width", "name", "content"])
    return run


def _shifted(ranks: np.ndarray, by: int) -> np.ndarray:
    out = np.zeros_like(ranks)
    out[:len(ranks) - by] = ranks[by:]
    return out


def equal_windows(data: np.ndarray, start: np.ndarray, copies: np.ndarray, length: int) -> np.ndarray:
    """Whether the window at each start equals another one, or stands for several copies.

    `data` has fewer than 2**21 bytes. Windows are sorted by their first PERIOD bytes, then
    by a three-way quicksort whose comparisons read the cover sample's ranks.
    """
    data = np.concatenate([data, np.zeros(length, np.uint8)])
    byte = data.astype(np.int64)
    two = byte * 256 + _shifted(byte, 1)
    four = pair_ranks(two, _shifted(two, 2))[0]
    eight = pair_ranks(four, _shifted(four, 4))[0]
    head = pair_ranks(eight, _shifted(eight, 8))[0]

    sample = np.flatnonzero(np.isin(np.arange(len(data)) % PERIOD, COVER))
    ranks, depth = head.copy(), PERIOD
    goal = (length - PERIOD) // PERIOD * PERIOD
    while depth < goal:
        step = min(depth, goal - depth)
        ranks[sample] = pair_ranks(ranks[sample], _shifted(ranks, step)[sample])[0]
        depth += step
    tails = [*range(depth, length - 7, 8), length - 8]

    found = copies > 1
    order = np.argsort(head[start], kind="stable")
    group = head[start][order]
    while len(order):
        first = np.flatnonzero(np.concatenate([[True], group[1:] != group[:-1]]))
        size = np.diff(np.append(first, len(group)))
        keep = np.repeat(size > 1, size)
        if not keep.all():
            order, group = order[keep], group[keep]
            first, size = None, size[size > 1]
            first = np.cumsum(size) - size
            if not len(order):
                break
        pivot = np.repeat(start[order[first + size // 2]], size)
        here = start[order]
        shift = SHIFT[here % PERIOD, pivot % PERIOD]
        sign = np.sign(ranks[here + shift] - ranks[pivot + shift])
        for at in tails:
            tie = np.flatnonzero(sign == 0)
            sign[tie] = np.sign(eight[here[tie] + at] - eight[pivot[tie] + at])
        same = sign == 0
        many = np.add.reduceat(same.astype(np.int64), first) > 1
        found[order[same & np.repeat(many, size)]] = True
        order, group = order[~same], (np.repeat(np.arange(len(first)), size) * 2 + (sign > 0))[~same]
        again = np.argsort(group, kind="stable")
        order, group = order[again], group[again]
    return found


def _cut_stretches(length: int):
    """A row with a text and its wanted stretches becomes one row per stretch with its bytes.

    Stretches under a very common name become a row per window instead: its two hashes, no bytes.
    """
    columns = ["doc", "row", "start", "name", "check", "copies", "bytes"]

    def rows(doc: int, row: int, **rest) -> pa.RecordBatch:
        n = len(rest["start"])
        rest |= {"doc": np.full(n, doc), "row": np.full(n, row)}
        return pa.RecordBatch.from_arrays([pa.array(rest[c], pa.binary() if c == "bytes" else pa.int64()) for c in columns], columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, borders = text_bytes(batch.column("text"))
            doc, row = batch.column("doc").to_numpy(), batch.column("row").to_numpy()
            for i, wanted in enumerate(batch.column("wanted")):
                data = texts[borders[i]:borders[i + 1]]
                start, width, name, copies, alike = (wanted.values.field(k).to_numpy() for k in range(5))
                few = alike <= MOST_ALIKE
                if few.any():
                    cut = [data[s:s + w - 1 + length].tobytes() for s, w in zip(start[few], width[few], strict=True)]
                    yield rows(doc[i], row[i], start=start[few], name=name[few], check=np.zeros(len(cut), np.int64),
                               copies=copies[few], bytes=cut)
                if not few.all():
                    width = width[~few]
                    each = np.repeat(start[~few] - np.cumsum(width) + width, width) + np.arange(width.sum())
                    yield rows(doc[i], row[i], start=each, name=RollingHash(data).of(each, each + length).view(np.int64),
                               check=RollingHash(data, mix(BYTE_VALUES)).of(each, each + length).view(np.int64),
                               copies=np.repeat(copies[~few], width), bytes=[None] * len(each))
    return run


def _equal_neighbours(*keys: np.ndarray) -> np.ndarray:
    same = np.logical_and.reduce([k[1:] == k[:-1] for k in keys])
    return np.append(same, False) | np.append(False, same)


def _sort_buckets(length: int):
    """Suffix-sorts rows ordered by name, a bucket of whole names at a time; returns repeated windows as ranges."""
    def solve(table: pa.Table) -> pa.RecordBatch:
        get = {c: table.column(c).to_numpy() for c in ("doc", "row", "start", "name", "check", "copies")}
        data, borders = text_bytes(table.column("bytes"))
        widths = np.maximum(np.diff(borders) - length + 1, 0)
        owner = np.repeat(np.arange(len(widths)), widths)
        offset = np.arange(len(owner)) - np.repeat(np.cumsum(widths) - widths, widths)
        at = np.flatnonzero(equal_windows(data, borders[owner] + offset, get["copies"][owner], length))
        first = np.flatnonzero(np.append(True, (np.diff(at) > 1) | (np.diff(owner[at]) > 0))[:len(at)])
        counted = np.flatnonzero((widths == 0) & _equal_neighbours(get["name"], get["check"]))
        width = np.append(np.diff(np.append(first, len(at))), np.ones(len(counted), np.int64))
        at = at[first]
        take = np.append(owner[at], counted)
        start = get["start"][take] + np.append(offset[at], np.zeros(len(counted), np.int64))
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (get["doc"][take], get["row"][take], start, width)],
                                          ["doc", "row", "start", "width"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for block in blocks(batches, "bytes", BUCKET_BYTES // 2):
            held.append(block)
            size += block.nbytes
            if size < BUCKET_BYTES:
                continue
            table = pa.Table.from_batches(held)
            name = table.column("name").to_numpy()
            change = np.flatnonzero(name[1:] != name[:-1])
            if len(change):
                yield solve(table.slice(0, change[-1] + 1))
                table = table.slice(change[-1] + 1)
            elif table.column("bytes").null_count:
                yield solve(table)  # one window in very many places: any two of them settle it
                table = table.slice(len(table) - 1)
            held, size = table.to_batches(), table.nbytes
        if held:
            yield solve(pa.Table.from_batches(held))
    return run


def _keep_rest(length: int):
    """Cuts the bytes covered by repeated windows out of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, "text"):
            data, borders = text_bytes(block.column("text"))
            ranges = block.column("ranges")
            owner = np.repeat(np.arange(len(block)), pc.fill_null(pc.list_value_length(ranges), 0).to_numpy())
            flat = ranges.flatten()
            start = flat.field("start").to_numpy() + borders[owner]
            change = np.zeros(len(data) + 1, np.int64)
            np.add.at(change, start, 1)
            np.add.at(change, start + flat.field("width").to_numpy() - 1 + length, -1)
            gone = np.cumsum(change)[:-1] > 0
            before = np.append(0, np.cumsum(gone))
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            inner = borders[:-1][borders[:-1] < len(data)]
            begins[inner] = gone[inner]
            spans = np.append(0, np.cumsum(begins))
            removed = before[borders[1:]] - before[borders[:-1]]
            rest = borders - before[borders]
            kept = pa.Array.from_buffers(pa.large_binary(), len(block), [None, pa.py_buffer(rest.astype(np.int64)), pa.py_buffer(data[~gone])])
            yield pa.RecordBatch.from_arrays(
                [block.column("id"), pa.array(np.diff(borders)), pa.array(removed),
                 pa.array(spans[borders[1:]] - spans[borders[:-1]]), kept.cast(pa.binary())],
                ["id", "n_bytes", "n_removed", "n_spans", "kept"])
    return run


def remove_repeats(docs: DataFrame, length: int = 200, id_column: str = "doc_id") -> DataFrame:
    """Texts without the bytes covered by a `length`-byte string that starts anywhere else too.

    Strings are compared as UTF-8 bytes, never across texts, and all judged on the input.
    Returns one row per input row: the id, n_bytes, n_removed, n_spans (maximal removed runs) and
    `kept`, the remaining bytes as binary (a cut may fall inside a character).

    A null text is an empty one; an empty or short text keeps everything. A row that occurs twice
    is two texts, so both lose what they share. Ids may be null or repeated. Other columns are
    ignored, whatever their names. An empty table gives an empty result.
    """
    if length < GRAM + PERIOD:
        raise ValueError(f"length must be at least {GRAM + PERIOD}")
    shared_dir(docs.sparkSession)
    texts = docs.select(F.xxhash64(id_column).alias("doc"), F.xxhash64("text", id_column).alias("row"),
                        F.col(id_column).alias("id"), "text")
    runs = texts.select("doc", "row", "text").mapInArrow(_name_stretches(length), STRETCH)
    names = (runs.groupBy("name").agg(F.count("*").alias("n"), (F.min("content") != F.max("content")).alias("differ"))
             .where("n > 1").drop("n"))
    shared = runs.join(names, "name").checkpoint()

    counted = shared.groupBy("name", "content", "differ").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc", "row", "start", "width")).alias("at"))
    whole = shared.join(counted.where("copies > 1").select("name", "content"), ["name", "content"], "left_semi")
    unlike = counted.where("differ")
    wanted = (unlike.join(unlike.groupBy("name").agg(F.count("*").alias("alike")), "name")
              .groupBy("at.doc", "at.row")
              .agg(F.collect_list(F.struct("at.start", "at.width", "name", "copies", "alike")).alias("wanted")))
    parts = (texts.join(wanted, ["doc", "row"])
             .mapInArrow(_cut_stretches(length), "doc long, row long, start long, name long, check long, copies long, bytes binary")
             .repartition("name").sortWithinPartitions("name", "check"))
    solved = parts.mapInArrow(_sort_buckets(length), "doc long, row long, start long, width long")
    ranges = (whole.select("doc", "row", "start", "width").unionByName(solved)
              .groupBy("doc", "row").agg(F.collect_list(F.struct("start", "width")).alias("ranges")))
    id_type = docs.schema[id_column].dataType.simpleString()
    return (texts.join(ranges, ["doc", "row"], "left")
            .mapInArrow(_keep_rest(length), f"id {id_type}, n_bytes long, n_removed long, n_spans long, kept binary")
            .withColumnRenamed("id", id_column))


def repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's size, what removing repeated 200-byte strings takes from it, and a digest of the rest."""
    rest = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return rest.withColumn("kept_sha256", F.sha2("kept", 256)).drop("kept")
