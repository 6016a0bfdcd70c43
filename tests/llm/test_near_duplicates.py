import random
import re

from funnelkit.llm import near_duplicates as nd


def brute(rows, size, percent):
    """Components by comparing every two texts."""
    sets = []
    for _, text in rows:
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        w = re.findall(r"[^\x20\x09-\x0D]+", low)
        sets.append({tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    group = list(range(len(rows)))
    find = lambda i: i if group[i] == i else find(group[i])
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a & b and 100 * len(a & b) >= percent * len(a | b):
                group[find(i)] = find(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        least[find(i)] = min(doc, least.get(find(i), doc))
    return [(doc, len(sets[i]), least[find(i)]) for i, (doc, _) in enumerate(rows)]


def corpus():
    rnd = random.Random(3)
    word = lambda: "".join(rnd.choice("abcdeFü") for _ in range(rnd.randint(1, 6)))
    prose = lambda n: [word() for _ in range(n)]
    rows = [prose(rnd.randint(1, 200)) for _ in range(40)]
    for n in (12, 40, 90, 300):
        base = prose(n)
        for k in range(25):  # copies drift away, so chains of links form
            near = list(base)
            for _ in range(rnd.randint(0, max(1, n // 60))):
                near[rnd.randrange(n)] = word()
            rows.append(near)
            if k % 4 == 0:
                base = near
    shared = prose(60)
    rows += [shared + prose(rnd.randint(1, 40)) for _ in range(40)]
    texts = [" ".join(r) for r in rows]
    texts += ["", None, " \t\n", "one", "ONE", "one two", "a b c", "A  b\nc", texts[3], texts[3].upper()]
    ids = list(range(100, 100 + len(texts)))
    rnd.shuffle(ids)
    return list(zip(ids, texts, strict=True))


def test_equals_all_pairs(spark):
    rows = corpus()
    for size, percent in ((4, 85), (5, 80)):
        docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, group string").repartition(4)
        got = nd.group_near_duplicates(docs, size, percent).collect()
        assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in got) == sorted(brute(rows, size, percent))
        assert sum(r.leads for r in got) == len({r.component_id for r in got})


def test_null_ids_repeated_rows_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (7, "a b c d e f"), (7, "a b c d e f"), (None, None)], "doc_id long, text string")
    got = nd.group_near_duplicates(docs).collect()
    assert sorted(((r.doc_id, r.component_id, r.leads) for r in got), key=str) == [(7, 7, True), (7, 7, True), (None, 7, False), (None, None, True)]
    assert nd.group_near_duplicates(docs.limit(0)).count() == 0


def test_frequent_ngrams_in_parts(spark, monkeypatch):
    """Texts from one template, most of them just below the threshold, with few texts allowed together."""
    base = [f"w{i}" for i in range(100)]
    texts = []
    for k in range(300):
        near = list(base)
        own = k - (k % 10 == 9)  # one in ten is closer to the text before it
        near[10 + 7 * own % 80] = f"x{own}"
        near[5] = f"y{k}"
        texts.append(" ".join(near))
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = sorted(brute(rows, 5, 85))
    assert len({r[2] for r in expected}) == 270
    tried, verified = [], nd.verified
    monkeypatch.setattr(nd, "verified", lambda texts, pairs, *rest: tried.append({tuple(r) for r in pairs.collect()}) or verified(texts, pairs, *rest))
    for together in (5000, 40):
        monkeypatch.setattr(nd, "MOST_TOGETHER", together)
        assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in nd.group_near_duplicates(docs, 5, 85).collect()) == expected
    assert tried[1] == tried[3]
