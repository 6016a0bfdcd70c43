"""The ranked search against scoring every document for every item."""

import math
import random
import re
from collections import Counter

import pytest

from funnelkit.llm import ranked_search

ODD = ["", None, "...", "É é", "漢字漢字 a1", "A" * 5000, "so " * 20_000]


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]


def ranked_plainly(docs, items, k):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    n, total = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    holding = Counter(t for _, c in counts for t in c)
    result = []
    for item, text in items:
        scores = []
        for doc, c in counts:
            slow = 25 + 75 * sum(c.values()) * n // total
            scores.append((-sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * slow)) for t in terms(text) if t in c), doc))
        result += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(s for s in scores if s[0] < 0)[:k], 1)]
    return sorted(result, key=str)


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(6)
    words = ["".join(rnd.choice("abcü") for _ in range(rnd.randint(1, 5))) for _ in range(300)]
    return [" ".join(rnd.choices(words[rnd.choice([0, 150]):], k=rnd.randint(1, 80))) for _ in range(900)] + ODD


@pytest.mark.parametrize("cells", [1 << 21, 1 << 13])
def test_equals_scoring_every_pair(spark, texts, monkeypatch, cells):
    monkeypatch.setattr(ranked_search, "CELLS", cells)
    docs = list(enumerate(texts + texts[:50]))  # copies have equal scores
    items = [(i, " ".join((t or "").split()[:30])) for i, t in enumerate(texts[::20] + ODD)] + [(None, "a b c"), (3, texts[60])]
    found = ranked_search.best_documents(spark.createDataFrame([(*d, 0) for d in docs], "doc_id long, text string, score int").repartition(3),
                                         spark.createDataFrame([(*i, 0) for i in items], "item_id long, text string, rank int"), 7)
    assert sorted(map(tuple, found.collect()), key=str) == ranked_plainly(docs, items, 7)


def test_hopeless_batches_are_skipped(monkeypatch):
    import numpy as np
    counts = np.kron(np.eye(4, dtype=np.int64), np.ones((8, 5), np.int64))
    table = np.kron(np.eye(4, dtype=np.int64), np.ones((64, 5), np.int64)) * 100
    table[:3] *= 5
    search = ranked_search.Search(counts, np.ones(20, np.int64), (1, 1), 3, np.full(32, 600))
    scored = []
    monkeypatch.setattr(search, "score", lambda members, rows, held, names: scored.append((members.start, len(rows))))
    search.show(table, np.arange(len(table)))
    assert sum(n for _, n in scored) <= 16 and {item for item, _ in scored} == {0}


def test_tables_without_rows(spark):
    docs, items = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert ranked_search.best_documents(docs, items).count() == 0
    assert ranked_search.best_documents(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0
