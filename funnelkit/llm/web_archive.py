"""WARC archives of web captures, and an index in two levels that finds them again.

Tasks write archives of bounded size, one gzip member for each record, straight to the shared folder.
Content that several captures share is stored once; the others become revisit records that refer to it.

The index sorts captures by URL key, host name reversed, so that a domain's pages stand together. It is
dealt into shards; a shard's file holds compressed blocks of entries and, at its end, a sparse directory
with the first key of each block. A lookup searches that directory by halving, reads and opens only the
blocks that can hold the key, and then reads the records' byte ranges from the archives, neighbours at once.

Files are opened with Arrow's file systems, so the folder may be local to all machines or in HDFS, S3, GCS
or Azure storage. A task that is run again writes files of its own; only those named in the stored tables count.
"""

from __future__ import annotations

import base64
import gzip
import json
import re
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import UTC, datetime
from hashlib import sha1
from itertools import groupby

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.llm.arrays import blocks
from funnelkit.sources.storage import shared_dir

ARCHIVE_BYTES = 256 << 20
BLOCK_ENTRIES = 1000
SHARD_ENTRIES = 1_000_000
#: Ranges of an archive are read in one go if no more than GAP bytes lie between them, up to READ bytes.
GAP, READ = 64 << 10, 4 << 20
#: Bytes of an archive whose records are read by one task.
STRETCH = 32 << 20
PLACE = "key string, archive string, start long, size long"
RECORD = "id string, url string, record_type string, refers_to string, payload_digest string, payload_bytes long, payload binary"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def url_key(url: Column) -> Column:
    """A URL as sorted by the index: host labels reversed, then port, path and query; no scheme, user or fragment.

    https://Blog.example.com/a?b#c is com,example,blog)/a?b. Text without a host keeps its order; null is ''.
    """
    text = F.regexp_replace(F.coalesce(url, F.lit("")), r"[\x00-\x20]", "%20")
    parts = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)([^#]*)"
    host = F.array_join(F.reverse(F.split(F.lower(F.regexp_extract(text, parts, 1)), r"\.")), ",")
    return F.when(text.rlike(parts), F.concat(host, F.lit(")"), F.regexp_extract(text, parts, 2))).otherwise(F.regexp_replace(text, "#.*", ""))


def header(first: str, fields: dict[str, object]) -> bytes:
    return "\r\n".join([first, *(f"{k}: {v}" for k, v in fields.items() if v is not None), "", ""]).encode()


def record(id_: str | None, url: str | None, payload: bytes, digest: str, origin: str | None, date: str) -> bytes:
    """One WARC record: a response, or a revisit of the capture `origin` that has the same payload."""
    http = header("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    body = http if origin is not None else http + payload
    name = lambda x: f"<urn:capture:{x}>"
    return header("WARC/1.1", {
        "WARC-Type": "response" if origin is None else "revisit", "WARC-Record-ID": name("" if id_ is None else id_), "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "WARC-Profile": SAME_PAYLOAD if origin is not None else None, "WARC-Refers-To": None if origin is None else name(origin),
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(body)}) + body + b"\r\n\r\n"


def parsed(data: bytes) -> dict[str, object]:
    """A record as its columns. Fails if a stored payload does not have the digest that its record names."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and sha1(payload).hexdigest() != digest:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    name = lambda field: fields[field][len("<urn:capture:"):-1] if field in fields else None
    size = int(re.search(rb"\r\nContent-Length: (\d+)", http)[1])
    return {"id": name("WARC-Record-ID") or None, "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"], "refers_to": name("WARC-Refers-To"),
            "payload_digest": digest, "payload_bytes": size, "payload": None if revisit else payload}


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    fields = [x.split() for x in schema.split(", ")]
    columns = zip(*rows, strict=True) if rows else [[]] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[kind]) for c, (_, kind) in zip(columns, fields, strict=True)], [name for name, _ in fields])


def _write_records(folder: str, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = FileSystem.from_uri(folder)
        out = None
        for block in blocks(batches, "payload"):
            rows = []
            for id_, url, key, payload, digest, origin in zip(*(block.column(c).to_pylist() for c in ("id", "url", "key", "payload", "digest", "origin")), strict=True):
                if out is None or start > ARCHIVE_BYTES:
                    if out:
                        out.close()
                    archive, start = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = files.open_output_stream(f"{base}/{archive}", compression=None)
                member = gzip.compress(record(id_, url, payload, digest, origin, date), 6, mtime=0)
                out.write(member)
                rows.append((key, archive, start, len(member)))
                start += len(member)
            yield _batch(rows, PLACE)
        if out:
            out.close()
    return run


def _write_shard(folder: str):
    """One index file from a sorted partition: compressed blocks, the directory, and the directory's size in 8 bytes."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = FileSystem.from_uri(folder)
        shard, out, directory, at, waiting = f"{uuid.uuid4().hex}.cdx.gz", None, [], 0, []

        def write() -> None:
            nonlocal at
            data = gzip.compress("\n".join(json.dumps(x, ensure_ascii=False) for x in waiting).encode(), 6, mtime=0)
            out.write(data)
            directory.append((waiting[0][0], at, len(data)))
            at += len(data)

        last = None
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                out = out or files.open_output_stream(f"{base}/{shard}", compression=None)
                waiting.append(row)
                last = row[0]
                if len(waiting) == BLOCK_ENTRIES:
                    write()
                    waiting = []
        if out:
            if waiting:
                write()
            data = gzip.compress(json.dumps(directory, ensure_ascii=False).encode(), 6, mtime=0)
            out.write(data + len(data).to_bytes(8, "big"))
            out.close()
            yield _batch([(shard, directory[0][0], last)], "shard string, first string, last string")
    return run


class Shard:
    """An index file: finds a key's entries by its directory, opening only blocks that can hold them."""

    def __init__(self, files: FileSystem, path: str):
        self.file = files.open_input_file(path)
        end = self.file.size() - 8
        size = int.from_bytes(self.file.read_at(8, end), "big")
        self.directory = json.loads(gzip.decompress(self.file.read_at(size, end - size)))
        self.firsts = [key.encode() for key, _, _ in self.directory]
        self.opened = (-1, [], [])

    def block(self, k: int) -> tuple[list[bytes], list[list]]:
        if self.opened[0] != k:
            _, at, size = self.directory[k]
            rows = [json.loads(line) for line in gzip.decompress(self.file.read_at(size, at)).decode().split("\n")]
            self.opened = (k, [r[0].encode() for r in rows], rows)
        return self.opened[1:]

    def find(self, key: str) -> Iterator[list[list]]:
        wanted = key.encode()
        # a key may begin in the block before the first one that starts with it
        for k in range(max(0, bisect_left(self.firsts, wanted) - 1), bisect_right(self.firsts, wanted)):
            keys, rows = self.block(k)
            yield rows[bisect_left(keys, wanted):bisect_right(keys, wanted)]


def write_archives(captures: DataFrame, folder: str, least: int = 1000) -> None:
    """Writes captures (id, url, payload) as WARC archives with their index, all below the new `folder`.

    Of captures with equal payloads of at least `least` bytes, the one with the greatest id is stored in full and the others
    refer to it. Text payloads are stored as UTF-8; a null payload is empty. A null url has no target; blanks and control
    characters of others are percent-encoded. Rows that repeat that greatest id are all stored in full, as are payloads without any id.
    """
    spark = captures.sparkSession
    named = captures.select("id", "url", F.coalesce(F.col("payload").cast("binary"), F.lit(b"")).alias("payload"))
    digest = F.sha1("payload")
    shared = (named.where(F.octet_length("payload") >= least).select("id", F.unhex(digest).alias("content")).groupBy("content")
              .agg(F.max("id").alias("origin"), F.count("*").alias("copies")).where("copies > 1"))
    # stored, so that Spark knows the size: a small table is sent to the captures, a large one is joined by shuffling, hot content split
    shared.drop("copies").write.parquet(f"{folder}/shared")
    joined = named.withColumn("digest", digest).join(spark.read.parquet(f"{folder}/shared"), F.unhex("digest") == F.col("content"), "left")
    origin = F.when(~F.col("id").eqNullSafe(F.col("origin")), F.col("origin"))
    rows = joined.select(F.col("id").cast("string").alias("id"), "url", url_key(F.col("url")).alias("key"), "payload", "digest", origin.cast("string").alias("origin"))
    FileSystem.from_uri(folder)[0].create_dir(FileSystem.from_uri(folder)[1] + "/files")
    rows.mapInArrow(_write_records(f"{folder}/files", datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")), PLACE).write.parquet(f"{folder}/places")
    places = spark.read.parquet(f"{folder}/places")
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), places.count() // SHARD_ENTRIES + 1)
    ordered = places.repartitionByRange(shards, "key", "archive", "start").sortWithinPartitions("key", "archive", "start")
    ordered.mapInArrow(_write_shard(f"{folder}/files"), "shard string, first string, last string").write.parquet(f"{folder}/shards")


def find_captures(urls: DataFrame, folder: str) -> DataFrame:
    """Where the archives in `folder` hold captures of the `url`s, each capture once: key, archive, start and size."""
    spark = urls.sparkSession
    # one row for each index file
    shards = sorted((r.first.encode(), r["last"].encode(), r.shard) for r in spark.read.parquet(f"{folder}/shards").collect())

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lasts, firsts = [x[1] for x in shards], [x[0] for x in shards]
        for batch in batches:
            yield _batch([(key, shards[k][2]) for key in batch.column("key").to_pylist()
                          for k in range(bisect_left(lasts, key.encode()), bisect_right(firsts, key.encode()))], "key string, shard string")

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = FileSystem.from_uri(f"{folder}/files")
        rows = ((shard, key) for batch in batches for key, shard in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for name, wanted in groupby(rows, lambda x: x[0]):
            shard = Shard(files, f"{base}/{name}")
            for _, key in wanted:
                for found in shard.find(key):
                    yield _batch(found, PLACE)

    keys = urls.select(url_key(F.col("url")).alias("key")).distinct()
    # rows are few but stand for much reading, so their tasks are not put together
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (keys.mapInArrow(deal, "key string, shard string").repartition(tasks, "shard").sortWithinPartitions("shard", "key")
            .mapInArrow(look_up, PLACE))


def read_captures(places: DataFrame, folder: str) -> DataFrame:
    """The records at `places`, a result of `find_captures`: id, url, record_type, refers_to, payload_digest, payload_bytes and payload.

    A revisit has no payload of its own; its digest and size are those of the capture it refers to.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = FileSystem.from_uri(f"{folder}/files")
        name = file = None

        def read(ranges: list[tuple[int, int]]) -> pa.RecordBatch:
            begin, end = ranges[0][0], ranges[-1][0] + ranges[-1][1]
            data = file.read_at(end - begin, begin)
            return _batch([tuple(parsed(gzip.decompress(data[at - begin:at - begin + size])).values()) for at, size in ranges], RECORD)

        near: list[tuple[int, int]] = []
        for batch in batches:
            for archive, start, size in zip(*(batch.column(c).to_pylist() for c in ("archive", "start", "size")), strict=True):
                if near and (archive != name or start - sum(near[-1]) > GAP or start + size - near[0][0] > READ):
                    yield read(near)
                    near = []
                if archive != name:
                    name, file = archive, files.open_input_file(f"{base}/{archive}")
                near.append((start, size))
        if near:
            yield read(near)

    stretch = F.floor(F.col("start") / STRETCH)
    tasks = int(places.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return places.repartition(tasks, "archive", stretch).sortWithinPartitions("archive", "start").mapInArrow(run, RECORD)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives all web pages, looks every URL up in the index and reads the captures back."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    archive = f"{shared_dir(spark)}/captures-{uuid.uuid4().hex}"
    write_archives(pages.select(F.col("page_id").alias("id"), "url", F.col("html").alias("payload")), archive)
    found = read_captures(find_captures(pages.select("url"), archive), archive)
    return found.select(F.col("id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to"))
