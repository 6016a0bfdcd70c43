"""SentencePiece BPE encoding by suffix-array matching, and decoding.

No piece of such a vocabulary continues past a space, so texts fall into segments that encode on
their own. The new segments of a batch are laid end to end and indexed by a suffix array; a binary
search per piece gives every place where it occurs. These edges, sorted by position, are all that
merging needs: neighbours are joined along the best-scored edge, leftmost first, until none is
left. Results equal those of the SentencePiece library for models with identity normalisation.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from funnelkit.llm.arrays import RollingHash, blocks, pair_ranks, text_bytes
from funnelkit.llm.text import whole

SPACE = "▁"
#: Segments a task remembers before it starts anew.
MOST_SEGMENTS = 200_000
#: Characters indexed at once, about; from twice as many on, a segment is indexed in overlapping windows.
MOST_INDEXED = 1 << 18
#: Longer segments are merged one by one.
LONG = 100


class Pieces:
    """The vocabulary: texts and scores of ordinary pieces, and the ids of single bytes."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor
        model = SentencePieceProcessor(model_file=path)
        every = range(model.get_piece_size())
        plain = [i for i in every if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
        self.ids = np.array(plain, np.int64)
        self.texts = [model.id_to_piece(i) for i in plain]
        self.scores = np.array([model.get_score(i) for i in every])
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in every if model.is_byte(i)}
        if any(re.search(f"[^{SPACE}]{SPACE}", t) for t in self.texts):
            raise ValueError("a piece continues past a space; its texts have no independent segments")
        self.points = np.full((len(plain), max(map(len, self.texts))), -2)
        for row, text in zip(self.points, self.texts, strict=True):
            row[:len(text)] = list(map(ord, text))
        said = dict(zip(plain, (t.replace(SPACE, " ").encode() for t in self.texts), strict=True)) | {i: bytes([b]) for b, i in self.bytes.items()}
        self.output = [said.get(i, b"") for i in every]


def suffix_array(chars: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes, ordered by their first `depth` characters at least. Takes fewer than 2**21 characters."""
    ranks, order = pair_ranks(chars, np.zeros_like(chars))
    have = 1
    while have < min(depth, len(ranks)):
        later = np.zeros_like(ranks)
        later[:len(ranks) - have] = ranks[have:] + 1
        (ranks, order), have = pair_ranks(ranks, later), 2 * have
    return order


def occurrences(chars: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Which piece stands at each place of `chars` (code points), by place and length: its index, or -1.

    `wanted` has a row per piece: its code points, then -2 up to the longest piece.
    """
    length, depth = (wanted >= 0).sum(1), wanted.shape[1]
    order = suffix_array(chars, depth)
    padded = np.append(chars.astype(np.int64), np.full(depth, -1))
    packed = lambda one, two, three: (one + 1) << 42 | (two + 1) << 21 | (three + 1)
    opening = packed(padded[order], padded[order + 1], padded[order + 2])  # sorted, as the suffixes are

    def search(past: bool) -> np.ndarray:
        """First suffix not below each piece, or the first beyond all that begin with it.

        A search for the first three characters leaves a short range for pieces that are longer.
        """
        lead = [np.where(length > k, wanted[:, k], (1 << 21) - 2 if past else -1) for k in range(3)]
        key = packed(*lead)
        low = np.searchsorted(opening, key, "right" if past else "left")
        long = np.flatnonzero(length > 3)
        high = low.copy()
        low[long], high[long] = np.searchsorted(opening, key[long], "left"), np.searchsorted(opening, key[long], "right")
        while (open_ := long[low[long] < high[long]]).size:
            middle = (low[open_] + high[open_]) // 2
            at, sign, tie = order[middle], np.zeros(len(open_), np.int64), np.arange(len(open_))
            for k in range(3, depth):
                tie = tie[(sign[tie] == 0) & (length[open_[tie]] > k)]
                if not len(tie):
                    break
                sign[tie] = np.sign(padded[at[tie] + k] - wanted[open_[tie], k])
            right = (sign < 0) | (past & (sign == 0))
            low[open_[right]] = middle[right] + 1
            high[open_[~right]] = middle[~right]
        return low

    first, last = search(False), search(True)
    count = last - first
    piece = np.repeat(np.arange(len(wanted), dtype=np.int32), count)
    start = order[np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(first, count)]
    edges = np.full((len(chars), depth + 1), -1, np.int32)
    edges[start, length[piece]] = piece
    return edges


def all_occurrences(chars: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """`occurrences` for any number of characters, by windows that overlap by the longest piece less one character."""
    windows, overlap = len(chars) // MOST_INDEXED, wanted.shape[1] - 1
    if windows < 2:
        return occurrences(chars, wanted)
    step = -(-len(chars) // windows)
    edges = np.empty((len(chars), overlap + 2), np.int32)
    for begin in range(0, len(chars), step):
        edges[begin:begin + step] = occurrences(chars[begin:begin + step + overlap], wanted)[:step]
    return edges


class Merger:
    """Joins neighbouring symbols of segments along the edges of their characters."""

    def __init__(self, edges: np.ndarray, scores: np.ndarray):
        self.edges, self.longest = edges, edges.shape[1] - 1
        self.scores = np.append(scores, -np.inf)  # the last for no edge

    def score(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        size = end - start
        return np.where(size <= self.longest, self.scores[self.edges[start, np.minimum(size, self.longest)]], -np.inf)

    def all_at_once(self, begin: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Starts of the symbols left in all segments, where each round makes every segment's best join."""
        done = []
        segment = np.repeat(np.arange(len(begin)), size)
        start = np.arange(len(segment)) + np.repeat(begin - np.cumsum(size) + size, size)
        limit = np.repeat(begin + size, size)
        end = start + 2
        value = np.where(end <= limit, self.score(start, np.minimum(end, limit)), -np.inf)  # of a symbol and the next
        while len(start):
            first = np.flatnonzero(np.append(True, segment[1:] != segment[:-1]))
            count = np.diff(np.append(first, len(start)))
            best = np.maximum.reduceat(value, first)
            going = best > -np.inf
            if not going.all():
                keep = np.repeat(going, count)
                done.append(start[~keep])
                start, limit, value, segment = start[keep], limit[keep], value[keep], segment[keep]
                best, count = best[going], count[going]
                if not len(start):
                    break
            at = np.flatnonzero(value == np.repeat(best, count))
            at = at[np.append(True, segment[at[1:]] != segment[at[:-1]])]
            stay = np.ones(len(start), bool)
            stay[at + 1] = False
            at -= np.arange(len(at))
            start, limit, value, segment = start[stay], limit[stay], value[stay], segment[stay]
            border = np.append(start, [0, 0])
            for k in (at, at[at > 0] - 1):
                after = np.where(border[k + 1] >= limit[k], limit[k] + 1, np.where(border[k + 2] > border[k + 1], border[k + 2], limit[k]))
                after = np.where((k + 1 < len(start)) & (segment[np.minimum(k + 1, len(start) - 1)] == segment[k]), np.minimum(after, limit[k]), -1)
                value[k] = np.where(after > 0, self.score(start[k], np.maximum(after, start[k])), -np.inf)
        return np.sort(np.concatenate(done)) if done else start

    def one(self, begin: int, end: int) -> list[int]:
        """The same for one long segment, with a queue of possible joins."""
        n = end - begin
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))

        def join(a: int) -> tuple | None:
            b = after[a]
            if b >= n or after[b] - a > self.longest or (found := self.edges[begin + a, after[b] - a]) < 0:
                return None
            return -self.scores[found], a, b, after[b]

        agenda = [e for a in range(n) if (e := join(a))]
        heapify(agenda)
        while agenda:
            _, a, b, c = heappop(agenda)
            if after[a] != b or after[b] != c:
                continue  # one side has been joined elsewhere
            after[a], after[b] = c, -1
            if c < n:
                before[c] = a
            for side in (before[a], a):
                if side >= 0 and (e := join(side)):
                    heappush(agenda, e)
        starts, a = [], 0
        while a < n:
            starts.append(begin + a)
            a = after[a]
        return starts


class Encoder:
    """Encodes batches of texts; remembers the segments it has met, by 64-bit hashes."""

    def __init__(self, pieces: Pieces):
        self.pieces = pieces
        self.clear()

    def clear(self) -> None:
        self.known, self.places = np.zeros(0, np.uint64), np.zeros(0, np.int64)  # sorted hashes, and which segment each is
        self.ids = np.zeros(0, np.int32)
        self.ends = np.zeros(1, np.int64)

    def learn(self, chars: np.ndarray, sizes: np.ndarray) -> None:
        """Encodes new segments and keeps their ids. `chars` has their code points, with one more after each segment."""
        begins = np.cumsum(sizes + 1) - sizes - 1
        chars = chars[:-1].astype(np.int64)
        chars[begins[1:] - 1] = 0x110000  # between segments, a character that no piece holds
        edges = all_occurrences(chars, self.pieces.points)
        merger = Merger(edges, self.pieces.scores[self.pieces.ids])
        short = sizes <= LONG
        starts = merger.all_at_once(begins[short], sizes[short])
        starts = np.sort(np.append(starts, [a for i in np.flatnonzero(~short) for a in merger.one(begins[i], begins[i] + sizes[i])]).astype(np.int64))
        owner = np.searchsorted(begins, starts, "right") - 1
        ends = np.minimum(np.append(starts[1:], len(chars)), begins[owner] + sizes[owner])
        piece = edges[starts, ends - starts]
        count = np.ones(len(starts), np.int64)
        ids = np.where(piece >= 0, self.pieces.ids[piece], 0)
        single = np.flatnonzero(piece < 0)
        spelled = [[self.pieces.bytes.get(b, 0) for b in chr(c).encode()] for c in chars[starts[single]].tolist()]
        count[single] = [len(x) for x in spelled]
        ids = np.repeat(ids, count)
        whose = np.zeros(len(starts), bool)
        whose[single] = True
        ids[np.repeat(whose, count)] = [i for x in spelled for i in x]
        total = np.cumsum(np.bincount(owner, count, len(sizes)).astype(np.int64))
        self.ends = np.append(self.ends, total + len(self.ids))
        self.ids = np.append(self.ids, ids.astype(np.int32))

    def meet(self, data: np.ndarray, begin: np.ndarray, end: np.ndarray, hashes: np.ndarray) -> None:
        """Learns the segments whose hashes are new."""
        found = np.searchsorted(self.known, hashes)
        new = np.flatnonzero(np.append(self.known, np.uint64(0))[found] != hashes) if len(self.known) else np.arange(len(hashes))
        names, at = np.unique(hashes[new], return_index=True)
        if not len(names):
            return
        begin, size = begin[new[at]], (end - begin)[new[at]] + 1  # the byte after a segment is overwritten below
        place = np.cumsum(size)
        text = np.append(data, np.uint8(10))[np.arange(place[-1]) + np.repeat(begin - place + size, size)]
        text[place - 1] = 10
        chars = np.frombuffer(text.tobytes().decode().encode("utf-32-le"), np.uint32).copy()
        chars[chars == 32] = ord(SPACE)
        until = np.cumsum((text & 0xC0) != 0x80)[place - 1]
        sizes = np.diff(until, prepend=0) - 1
        for part in np.split(np.arange(len(names)), np.flatnonzero(np.diff(until // MOST_INDEXED)) + 1):
            self.learn(chars[until[part[0]] - sizes[part[0]] - 1:until[part[-1]]], sizes[part])
        known, places = np.append(self.known, names), np.append(self.places, len(self.places) + np.arange(len(names)))
        order = np.argsort(known)
        self.known, self.places = known[order], places[order]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids one after another, and the n + 1 borders between texts. A null text is an empty one."""
        if len(self.known) > MOST_SEGMENTS:
            self.clear()
        plain = pc.replace_substring(pc.fill_null(texts.cast(pa.large_string()), ""), SPACE, " ")
        opened = pc.if_else(pc.equal(plain, ""), "", pc.binary_join_element_wise(pa.scalar(" ", pa.large_string()), plain, pa.scalar("", pa.large_string())))
        data, borders = text_bytes(opened)
        space = data == 32
        edge = space.copy()
        edge[1:] &= ~space[:-1]
        edge[borders[:-1][borders[:-1] < borders[1:]]] = True
        begin = np.flatnonzero(edge)
        end = np.append(begin[1:], len(data))[:len(begin)]
        hashes = RollingHash(data).of(begin, end)
        self.meet(data, begin, end, hashes)
        code = self.places[np.searchsorted(self.known, hashes)]
        count = self.ends[code + 1] - self.ends[code]
        total = np.append(0, np.cumsum(count))
        ids = self.ids[np.repeat(self.ends[code] - total[:-1], count) + np.arange(total[-1])]
        return ids, total[np.searchsorted(begin, borders)]


def encode(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """Adds `pieces`, the ids of `text`, to every row; a null or empty text has none. All other columns stay."""
    model = docs.sparkSession.sparkContext.broadcast(pieces)
    rest = docs.drop("pieces")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(model.value)
        for block in blocks(batches, "text"):
            ids, borders = encoder.encode(block.column("text"))
            made = pa.ListArray.from_arrays(pa.array(borders, pa.int32()), pa.array(ids))
            yield pa.RecordBatch.from_arrays([*block.columns, made], [*block.schema.names, "pieces"])

    return rest.mapInArrow(run, StructType([*rest.schema, StructField("pieces", ArrayType(IntegerType()))]))


def decode(docs: DataFrame, pieces: Pieces) -> DataFrame:
    """Adds `decoded`, the text that `pieces` stand for; bytes that form no character become U+FFFD."""
    model = docs.sparkSession.sparkContext.broadcast(pieces)
    rest = docs.drop("decoded")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output = model.value.output
        for batch in (whole_batch.slice(begin, 1000) for whole_batch in batches for begin in range(0, whole_batch.num_rows, 1000)):
            texts = [b"".join([output[i] for i in ids or ()]).removeprefix(b" ").decode("utf-8", "replace")
                     for ids in (x.as_py() if x.values is None else x.values.to_numpy(zero_copy_only=False).tolist() for x in batch.column("pieces"))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    return rest.mapInArrow(run, StructType([*rest.schema, StructField("decoded", StringType())]))


def encoded_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Piece ids of every document, and whether decoding them gives the text back."""

    pieces = Pieces(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    both = decode(encode(docs, pieces), pieces)
    return both.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces",
                       (F.col("decoded") == whole()).alias("round_trip"), F.sha2("decoded", 256).alias("decoded_sha256"))
