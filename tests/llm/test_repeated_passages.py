import hashlib
import random
from collections import Counter

import numpy as np

from funnelkit.llm import repeated_passages as rp


def brute(texts, length):
    """Repeated windows by plain counting."""
    raw = [(t or "").encode() for t in texts]
    seen = Counter(r[i:i + length] for r in raw for i in range(len(r) - length + 1))
    out = []
    for r in raw:
        gone = np.zeros(len(r), bool)
        for i in range(len(r) - length + 1):
            if seen[r[i:i + length]] > 1:
                gone[i:i + length] = True
        spans = int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum())
        kept = bytes(b for b, g in zip(r, gone, strict=True) if not g)
        out.append((len(r), int(gone.sum()), spans, hashlib.sha256(kept).hexdigest()))
    return out


def corpus():
    rnd = random.Random(5)
    word = lambda: "".join(rnd.choice("abcdeü") for _ in range(rnd.randint(1, 7)))
    prose = lambda n: " ".join(word() for _ in range(n))
    passage = prose(70)
    texts = [prose(rnd.randint(1, 300)) for _ in range(30)]
    texts += [prose(20) + passage + prose(20) for _ in range(25)]
    base = prose(250).split(" ")
    for _ in range(15):  # near copies
        near = list(base)
        near[rnd.randrange(len(near))] = word()
        texts.append(" ".join(near))
    texts += ["Sich " * 300, "Sich " * 90, "x" * 400, "x" * 200, "x" * 199, "", None, texts[0], texts[0]]
    texts += [prose(30) + (prose(30) + " ") * 3, passage[:250], passage[40:241]]
    return texts


def check(spark, texts, length=200):
    rows = [(i, t, "clash", i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, name string, start long").repartition(5)
    got = rp.remove_repeats(docs, length).collect()
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest()) for r in got}
    assert [found[i] for i in range(len(texts))] == brute(texts, length)


def test_equals_plain_counting(spark):
    check(spark, corpus())


def test_common_names_are_settled_by_counting(spark, monkeypatch):
    monkeypatch.setattr(rp, "MOST_ALIKE", 3)
    monkeypatch.setattr(rp, "BUCKET_BYTES", 5000)
    check(spark, corpus())


def test_long_text_in_pieces(monkeypatch):
    monkeypatch.setattr(rp, "PLACES", 1 << 10)
    data = np.random.default_rng(1).integers(97, 100, 5000).astype(np.uint8)
    row, start, width, _, _ = rp.stretches(data, np.array([0, 5000]), 200)
    assert sorted(x for s, w in zip(start, width, strict=True) for x in range(s, s + w)) == list(range(4801))


def test_repeated_rows_null_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "ab " * 80), (1, "ab " * 80), (None, "q" * 150), (None, None)], "doc_id long, text string")
    rows = rp.remove_repeats(docs).collect()
    assert sorted((r.doc_id or 0, r.n_bytes, r.n_removed) for r in rows) == [(0, 0, 0), (0, 150, 0), (1, 240, 240), (1, 240, 240)]
    assert rp.remove_repeats(docs.limit(0)).count() == 0
