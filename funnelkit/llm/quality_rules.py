"""Quality verdicts by a learned decision list.

Each text gets a few statistics. From labelled texts, sequential covering grows one
conjunction of thresholds at a time that singles out bad texts, prunes it on rows it was
not grown on, removes what it covers and goes on. The ordered rules become one Spark
conditional expression, so scoring is an ordinary column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.llm.text import BLANKS, once, whole, word_list
from funnelkit.sources.storage import shared_dir

SYMBOLS = "#*$%&|<>"
MEASURES = {
    "n_words": F.col,
    "word_length": lambda _: F.col("word_chars") / F.greatest("n_words", F.lit(1)),
    "symbol_share": lambda _: F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
    "dup_lines_per_word": lambda _: F.col("n_dup_lines") / F.greatest("n_words", F.lit(1)),
    "repeat_share": lambda _: F.col("n_repeat_words") / F.greatest("n_words", F.lit(1)),
}
CUTS = [0.01, 0.02, 0.05, 0.1, 0.2, 0.35, 0.5, 0.65, 0.8, 0.9, 0.95, 0.98, 0.99]


def add_statistics(docs: DataFrame) -> DataFrame:
    """Adds n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of `text` (null: an empty text).

    n_dup_lines counts lines with a word that equal an earlier line; n_repeat_words counts words
    inside three-word windows that occur at least twice in the text.
    """
    text = whole()
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    first = docs.withColumns({
        "_words": once(F.transform(word_list(text), lambda w: F.xxhash64(w))),
        "_lines": once(lines),
        "word_chars": F.char_length(F.translate(text, BLANKS, "")).cast("long"),
        "n_symbols": (F.char_length(text) - F.char_length(F.translate(text, SYMBOLS, ""))).cast("long"),
    })
    word = lambda i: F.get("_words", i)
    second = first.withColumns({
        "n_words": F.size("_words").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": once(F.when(F.size("_words") < 4, F.array().cast("array<bigint>")).otherwise(
            F.transform(F.sequence(F.lit(0), F.size("_words") - 3), lambda i: F.xxhash64(word(i), word(i + 1), word(i + 2))))),
    }).drop("_words", "_lines")
    third = second.withColumn("_sorted", once(F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))))).drop("_windows")
    near = lambda i: F.get("_sorted", i)["h"]
    repeated = F.filter("_sorted", lambda x, i: x["h"].eqNullSafe(near(i - 1)) | x["h"].eqNullSafe(near(i + 1)))
    covered = F.array_distinct(F.flatten(F.transform(repeated, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2))))
    return third.withColumn("n_repeat_words", F.when(F.col("_sorted").isNull(), 0).otherwise(F.size(covered)).cast("long")).drop("_sorted")


@dataclass(frozen=True)
class Condition:
    measure: str
    above: bool
    cut: float

    def column(self) -> Column:
        value = MEASURES[self.measure](self.measure)
        return value > self.cut if self.above else value <= self.cut


def learn_rules(labelled: DataFrame, bad: str = "bad", precision: float = 0.9, least: int = 5, most_terms: int = 3) -> list[list[Condition]]:
    """Ordered conjunctions that single out rows whose column `bad` is 1.

    `labelled` has the statistics of add_statistics. It is reduced in Spark to counts per cell of
    measure bins; only those counts, at most one row per labelled row, reach the driver. A rule
    stays if at least `precision` of what it covers is bad, both where it was grown and on the
    third of the rows held back for pruning. Without labels there are no rules.
    """
    values = labelled.where(F.col(bad).isNotNull()).select(
        *(f(m).cast("double").alias(m) for m, f in MEASURES.items()), F.col(bad).cast("int").alias("_bad"))
    cuts = values.agg(*(F.percentile_approx(m, CUTS, 10000).alias(m) for m in MEASURES)).first().asDict()
    if not any(cuts.values()):
        return []
    cuts = {m: sorted(set(c)) for m, c in cuts.items()}
    bins = [sum((F.col(m) > c).cast("int") for c in cuts[m]).alias(m) for m in MEASURES]
    back = (F.pmod(F.xxhash64(*MEASURES), F.lit(3)) == 0).alias("back")
    cells = values.select(*bins, back, "_bad").groupBy(*MEASURES, "back").agg(F.sum("_bad").alias("b"), F.count("*").alias("n")).collect()

    def share(rows: list, smooth: float = 0) -> float:
        n = sum(r.n for r in rows)
        return sum(r.b for r in rows) / (n + smooth) if n else 0.0

    def covers(rule: list[tuple], r) -> bool:
        return all((r[m] > k) == above for m, above, k in rule)

    rules = []
    while True:
        grow, held = [r for r in cells if not r.back], [r for r in cells if r.back]
        rule: list[tuple] = []
        while len(rule) < most_terms and share(grow) < 1:
            best = (share(grow, 2), None)
            for m in MEASURES:
                for k in range(len(cuts[m])):
                    for above in (True, False):
                        part = [r for r in grow if (r[m] > k) == above]
                        if sum(r.b for r in part) >= least:
                            best = max(best, (share(part, 2), (m, above, k)), key=lambda x: x[0])
            if best[1] is None:
                break
            rule.append(best[1])
            grow = [r for r in grow if covers(rule[-1:], r)]
        while len(rule) > 1 and share([r for r in held if covers(rule[:-1], r)], 2) >= share([r for r in held if covers(rule, r)], 2):
            rule.pop()
        covered = [r for r in cells if covers(rule, r)]
        if not rule or min(share(covered), share([r for r in covered if r.back])) < precision:
            return rules
        rules.append([Condition(m, above, float(cuts[m][k])) for m, above, k in rule])
        cells = [r for r in cells if not covers(rule, r)]


def kept(rules: list[list[Condition]]) -> Column:
    """The decision list as a column: the first rule that holds rejects a row; else it is kept."""
    verdict = F.when(F.lit(False), False)
    for rule in rules:
        holds = F.lit(True)
        for condition in rule:
            holds &= condition.column()
        verdict = verdict.when(holds, False)
    return verdict.otherwise(True)


def judge(docs: DataFrame, labels: DataFrame, fit_rows: int = 20_000) -> DataFrame:
    """Adds the statistics, base_failed and kept to every row of `docs` (doc_id, text).

    base_failed marks texts under 50 words or with over half their words in repeated windows;
    those are never kept. Rules are learned from `labels` (doc_id, quality: 0 is bad), at most
    `fit_rows` of them, chosen by a hash of the id. Null ids and null qualities teach nothing;
    null texts are empty and fail. Columns of `docs` named like an added one are replaced.
    """
    shared_dir(docs.sparkSession)
    chosen = (labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id")
              .agg((F.min("quality") == 0).cast("int").alias("bad"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(fit_rows))
    labelled = add_statistics(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")).drop("text").checkpoint()
    rules = learn_rules(labelled)
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return add_statistics(docs).withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & kept(rules))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's statistics and whether the learned rules keep it."""
    judged = judge(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
