"""Document fingerprints from random subsets of a lexicon (I-Match).

Words that are neither too common nor too rare in a reference corpus identify a text best. A
text's distinct words inside that band are sorted and hashed as a whole, then again for random
subsets of the lexicon that shrink from level to level. An edit changes the hashes of the subsets
that hold a changed word and leaves the others alone, so the share of equal hashes tells how
alike two texts are, short or long.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.llm.text import once, whole, word_list

#: Random nested subsets: each draw starts with a quarter of the lexicon and halves it level by level.
DRAWS = 10
LEVELS = 10


def word_hashes(text: Column) -> Column:
    """The distinct words of a text that is not null, as 64-bit hashes."""
    return F.array_distinct(F.transform(word_list(text), lambda w: F.xxhash64(w)))


class Lexicon:
    """Words (64-bit hashes) in buckets, so that an expression tells at once whether it holds a word."""

    def __init__(self, words: list[int]):
        self.size = 1 << max(len(words), 1).bit_length()
        buckets = [[] for _ in range(self.size)]
        for word in words:
            buckets[word % self.size].append(word)
        self.text = json.dumps(buckets)

    def holds(self, word: Column) -> Column:
        buckets = F.from_json(F.lit(self.text), "array<array<bigint>>")
        return F.array_contains(F.get(buckets, word.bitwiseAND(self.size - 1).cast("int")), word)


def band(docs: DataFrame, least: float = 0.001, most: float = 0.05) -> Lexicon:
    """The words that stand in at least the share `least` and at most the share `most` of all texts, and in two or more.

    These are limits of inverse document frequency, so they mean the same at every corpus size. Every row and every
    word counts. As each word takes up a share `least` of the texts, there are at most 1 / least times as many as an
    average text has different words: few enough for every task to hold.
    """
    total = docs.count()
    words = docs.select(F.explode(word_hashes(whole())).alias("word")).groupBy("word").agg(F.count("*").alias("texts"))
    fewest = max(2, least * total)
    return Lexicon(words.where(F.col("texts").between(fewest, max(fewest, most * total))).select("word").toPandas()["word"].tolist())


def fingerprint(text: Column, lexicon: Lexicon) -> Column:
    """One hash per random lexicon subset, as text; '-' where a subset holds no word of the text.

    A text without words in the lexicon is fingerprinted by all its words. Null texts are empty.
    """
    def hashed(terms: Column) -> Column:
        return F.when(F.size(terms) == 0, "-").otherwise(F.substring(F.lower(F.hex(F.xxhash64(terms))), -8, 8))

    def draw(terms: Column, seed: int) -> Column:
        within = lambda some, mask: F.filter(some, lambda t: F.xxhash64(t, F.lit(seed)).bitwiseAND(mask) == 0)
        quarter = F.filter(terms, lambda t: F.shiftright(t, 2 * seed + 8).bitwiseAND(3) == 0)  # terms are hashes already
        start = F.struct(quarter.alias("rest"), F.array().cast("array<string>").alias("out"))
        halve = lambda done, mask: F.struct(within(done["rest"], mask).alias("rest"), F.concat(done["out"], F.array(hashed(done["rest"]))).alias("out"))
        masks = F.array(*(F.lit((2 << level) - 1).cast("long") for level in range(LEVELS)))
        return F.aggregate(masks, start, halve, lambda x: x["out"])

    # arrays of one element, as Spark computes what a function is applied to once, not wherever it is used
    every = F.array(word_hashes(F.coalesce(text, F.lit(""))))
    known = F.transform(every, lambda words: F.struct(words.alias("words"), F.filter(words, lexicon.holds).alias("held")))
    sets = F.transform(known, lambda x: F.array_sort(F.when(F.size(x["held"]) > 0, x["held"]).otherwise(x["words"])))
    return F.array_join(F.flatten(F.transform(sets, lambda t: F.concat(F.array(hashed(t)), *(draw(t, seed) for seed in range(DRAWS))))), " ")


def likeness(one: Column, other: Column) -> Column:
    """Share of lexicon subsets that agree, among those that hold a word of either text (0 to 1)."""
    pairs = F.filter(F.arrays_zip(F.split(one, " ").alias("a"), F.split(other, " ").alias("b")), lambda x: (x["a"] != "-") | (x["b"] != "-"))
    same = F.size(F.filter(pairs, lambda x: x["a"] == x["b"]))
    return F.when(one == other, 1.0).when(F.size(pairs) == 0, 0.0).otherwise(same / F.size(pairs))


def add_fingerprints(docs: DataFrame, lexicon: Lexicon | None = None, names: dict[str, str] | None = None) -> DataFrame:
    """Adds `fingerprint` of `text` to every row; equal texts get equal ones, whatever else a row holds.

    `names` gives other text columns and the names of their fingerprints; `lexicon` is a result of `band`.
    """
    lexicon = band(docs) if lexicon is None else lexicon
    names = names or {"text": "fingerprint"}
    return docs.select(*docs.drop(*names.values()).columns, *(once(fingerprint(F.col(x), lexicon)).alias(name) for x, name in names.items()))


def fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document."""
    return add_fingerprints(spark.read.parquet(f"{folder}/documents.parquet")).select("doc_id", "fingerprint")
