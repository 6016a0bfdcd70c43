"""Captures written to archives and read back through the index."""

import gzip
import random
from hashlib import sha1
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from funnelkit.llm import web_archive

LONG = "<p>the same page</p>" * 100


@pytest.fixture(scope="module")
def captures():
    rnd = random.Random(9)
    rows = [(i, f"https://h{rnd.randint(0, 9)}.example.com/{rnd.randint(0, 30)}?q=é", rnd.choice([LONG, LONG + "x", f"page {i}\r\n\r\n" * 200, "short", ""])) for i in range(400)]
    rows += [(400 + i, "http://hot.example.org/", "v" * 990 + str(i)) for i in range(300)]
    return rows + [(900, None, LONG), (901, "", None), (902, "no url at all\n", "é" * 999), (903, "HTTP://u@H1.Example.com:80/A B#c", "漢" * 5000), (None, "http://x.example.com", LONG), (7, "http://y.example.com", LONG)]


@pytest.mark.parametrize(("entries", "archive_bytes"), [(1000, 256 << 20), (7, 2000)])
def test_round_trip(spark, scratch, captures, monkeypatch, entries, archive_bytes):
    monkeypatch.setattr(web_archive, "BLOCK_ENTRIES", entries)
    monkeypatch.setattr(web_archive, "ARCHIVE_BYTES", archive_bytes)
    table = spark.createDataFrame([(*c, "extra") for c in captures], "id long, url string, payload string, key string").repartition(5)
    web_archive.write_archives(table, f"{scratch}/a")
    got = web_archive.read_captures(web_archive.find_captures(table.union(table), f"{scratch}/a"), f"{scratch}/a").collect()
    greatest = {}
    for i, _, payload in captures:
        greatest[payload] = max(greatest.get(payload, -1), -1 if i is None else i)
    expected = []
    for i, _, payload in captures:
        data = (payload or "").encode()
        origin = greatest[payload] if len(data) >= 1000 and greatest[payload] != i else None
        expected.append((i, "response" if origin is None else "revisit", origin, sha1(data).hexdigest(), len(data), data if origin is None else None))
    rows = [(r.id and int(r.id), r.record_type, r.refers_to and int(r.refers_to), r.payload_digest, r.payload_bytes, None if r.payload is None else bytes(r.payload)) for r in got]
    assert sorted(rows, key=str) == sorted(expected, key=str)


def test_lookup_opens_few_blocks(spark, scratch, captures, monkeypatch):
    monkeypatch.setattr(web_archive, "BLOCK_ENTRIES", 5)
    web_archive.write_archives(spark.createDataFrame(captures, "id long, url string, payload string").coalesce(1), f"{scratch}/a")
    wanted = captures[3][1]
    found = web_archive.find_captures(spark.createDataFrame([("http://other.example.net/",), (wanted.replace("https", "http"),), (None,)], "url string"), f"{scratch}/a")
    ids = {r.id for r in web_archive.read_captures(found, f"{scratch}/a").collect()}
    assert ids == {str(i) for i, url, _ in captures if url in (wanted, None, "")}
    opened = []
    for name in Path(f"{scratch}/a/files").glob("*.cdx.gz"):
        shard = web_archive.Shard(web_archive.FileSystem.from_uri(str(name))[0], str(name))
        block = shard.block
        monkeypatch.setattr(shard, "block", lambda k, block=block: opened.append(k) or block(k))
        list(shard.find("com,example,h3)/5"))
    assert len(opened) <= 2 * len(list(Path(f"{scratch}/a/files").glob("*.cdx.gz")))


def test_archives_are_plain_warc(spark, scratch):
    web_archive.write_archives(spark.createDataFrame([(1, "http://a.example.com/", "text")], "id long, url string, payload string"), f"{scratch}/a")
    data = b"".join(gzip.decompress(p.read_bytes()) for p in Path(f"{scratch}/a/files").glob("*.warc.gz"))
    head, block = data.split(b"\r\n\r\n", 1)
    length = int(head.split(b"Content-Length: ")[1].split(b"\r\n")[0])
    assert head.startswith(b"WARC/1.1\r\nWARC-Type: response\r\n") and block[length:] == b"\r\n\r\n" and block[:length].endswith(b"\r\n\r\ntext")
    with pytest.raises(ValueError, match="damaged"):
        web_archive.parsed(data.replace(b"\r\n\r\ntext", b"\r\n\r\ntaxt"))


def test_keys_and_empty_table(spark, scratch):
    urls = spark.createDataFrame([("https://u@Blog.Example.com:81/a?b#c",), ("//x.org",), ("a b#c",), (None,)], "url string")
    assert [r[0] for r in urls.select(web_archive.url_key(F.col("url"))).collect()] == ["com,example,blog):81/a?b", "org,x)", "a%20b", ""]
    web_archive.write_archives(spark.createDataFrame([], "id long, url string, payload string"), f"{scratch}/a")
    assert web_archive.read_captures(web_archive.find_captures(urls, f"{scratch}/a"), f"{scratch}/a").count() == 0
