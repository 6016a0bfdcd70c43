"""The phrase miner against plain counting of all phrases."""

import random
import re
from collections import Counter

import pytest

from funnelkit.llm.phrases import collocations


def counted_plainly(rows, least, most):
    found, total = Counter(), Counter()
    for lang, text in rows:
        for piece in re.split(r"[.,;:!?\n\v\f\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            total[lang or "und"] += len(words)
            found.update((lang or "und", tuple(words[i:i + k])) for k in range(1, 6) for i in range(len(words) - k + 1))
    several = {key: n for key, n in found.items() if n >= least and len(key[1]) > 1}
    inside = {(lang, p[a:b]) for (lang, p), n in several.items() for a in range(len(p)) for b in range(a + 2, len(p) + 1)
              if b - a < len(p) and n >= several[lang, p[a:b]]}
    result = []
    for lang in total:
        rows = []
        for (of, p), a in several.items():
            if of == lang and (of, p) not in inside:
                parts = [(found[lang, p[:k]], found[lang, p[k:]]) for k in range(1, len(p))]
                score, _, (left, right) = min((1000 * a * total[lang] // (x * y), k, (x, y)) for k, (x, y) in enumerate(parts))
                rows.append((-score, -a, " ".join(p).encode(), left, right))
        result += [(lang, rank, p.decode(), -a, left, right, total[lang], -score) for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:most], 1)]
    return sorted(result)


@pytest.fixture(scope="module")
def rows():
    rnd = random.Random(3)
    words = ["so", "it", "Es", "en", "é", "漢字", "x" * 300, "goes", "on", "a|b", "\x00", "well"]
    texts = [" ".join(rnd.choice(words) + rnd.choice(["", "", "", ",", "\n", "\t"]) for _ in range(rnd.randint(0, 60))) for _ in range(150)]
    return [(rnd.choice(["en", "es", None, "en"]), t) for t in texts] + [("en", None), (None, ""), ("es", " .,\t"), ("en", "on and on " * 3000)] + [("es", texts[0])] * 30


@pytest.mark.parametrize(("least", "most", "ranked"), [(5, 40, 1 << 18), (3, 10_000, 4)])
def test_equals_plain_counting(spark, rows, least, most, ranked):
    """With four ranks only, nearly all phrases are counted by their hashes."""
    docs = spark.createDataFrame([(*r, 1, "kept") for r in rows], "lang string, text string, n long, word string").repartition(3)
    assert sorted(map(tuple, collocations(docs, least, most, ranked).collect())) == counted_plainly(rows, least, most)


def test_empty_table(spark):
    assert collocations(spark.createDataFrame([], "lang string, text string")).count() == 0


def test_products_beyond_64_bits(spark):
    from pyspark.sql import functions as F

    from funnelkit.llm.phrases import association
    a, n, left, right = 10**12 + 7, 3 * 10**13 + 1, 2 * 10**12 + 3, 10**12 + 9
    got = spark.range(1).select(association(*(F.lit(x).cast("long") for x in (a, n, left, right)))).first()[0]
    assert got == 1000 * a * n // (left * right)
