"""Secret scanning over content-addressed text versions.

A version is named by the digest of its text. Only pairs of digest and rule version that the
stored ledger does not hold are scanned, each once however many rows share the text; the
findings then join back to all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.llm.digest_store import DigestStore, digest, results
from funnelkit.llm.text import once, whole
from funnelkit.sources.storage import job_dir

RULES_VERSION = "2"
#: What may stand around the lines of a key: white space, also as escapes, quotes and marks of quoting or comments.
AROUND = r"""(?:\\[nrt]|[\s"'>|#*,;\\])*+"""
#: Base64 that belongs to a key: long runs, and shorter ones that end a line or the text.
RUN = r"""(?:[A-Za-z0-9+/=]{16,}+|[A-Za-z0-9+/=]++(?=[\x20\t"',;]*+(?:[\r\n\\]|\z)))"""
END = r"(?:[^-]++|-(?!----))*+-{5,}END [A-Z ]{0,40}PRIVATE KEY-----"
#: A private key goes on to its END line, or without one over its headers and all base64 that follows.
PRIVATE = rf"-----BEGIN [A-Z ]{{0,40}}PRIVATE KEY-----(?:{END}|(?:{AROUND}(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+(?:{AROUND}{RUN})*+)"
#: Patterns by kind; a match counts if the given group has at least so many characters.
RULES = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
    "private": (PRIVATE, 0, 1),
}
BASE = ("assign", "access", "hex")
SPAN = "array<struct<start:int,rank:int,kind:string,stop:int>>"


def spans(text: Column, kind: str) -> Column:
    """Where one kind's matches lie, in code points: leftmost first, never overlapping."""
    pattern, group, least = RULES[kind]
    rank = list(RULES).index(kind)
    found = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.char_length).alias("gap"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.char_length).alias("long"),
        F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.char_length).alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("out"))

    def step(done: Column, x: Column) -> Column:
        begin = done["at"] + x["gap"]
        stop = begin + F.coalesce(x["long"], F.lit(0))
        span = F.array(F.struct(begin.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), stop.alias("stop")))
        return F.struct(stop.alias("at"), F.when(x["value"] >= least, F.concat(done["out"], span)).otherwise(done["out"]).alias("out"))

    return F.when(text.rlike(pattern), F.aggregate(found, start, step, lambda x: x["out"])).otherwise(F.array().cast(SPAN))


def ledger(spark: SparkSession, folder: str) -> DigestStore:
    """The stored ledger of the texts of one input folder."""
    return DigestStore(spark, job_dir(spark, "secret_ledger", folder), f"findings {SPAN}")


def scan(docs: DataFrame, known: DigestStore | None = None) -> DataFrame:
    """`docs` (text) with `blob` (text digest) and `findings`, spans ordered by start and kind.

    With a ledger, only texts that it lacks for these rules are scanned, and it takes in what they hold. A
    null text is empty; rows with equal texts get equal findings. Columns of the two names are replaced.
    """
    every = F.sort_array(F.concat(*(spans(F.col("text"), kind) for kind in RULES)))
    named = docs.drop("blob", "findings").withColumn("blob", digest())
    found = results(named.select(F.col("blob").alias("digest"), whole().alias("text")),
                    lambda texts: texts.select("digest", once(every).alias("findings")), RULES_VERSION, known)
    held = found.where(F.size("findings") > 0).withColumnRenamed("digest", "blob")
    return named.join(held, "blob", "left").withColumn("findings", F.coalesce("findings", F.array().cast(SPAN)))


def listed(findings: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(findings, lambda x: F.concat_ws(":", x["kind"], x["start"], x["stop"])), ",")


def masked(text: Column, findings: Column) -> Column:
    """The text with every finding replaced by its kind in square brackets; overlapping ones count as one."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(done: Column, x: Column) -> Column:
        clear = F.when(x["start"] >= done["at"], F.concat(
            done["out"], F.substring(text, done["at"] + 1, x["start"] - done["at"]), F.lit("["), x["kind"], F.lit("]"))).otherwise(done["out"])
        return F.struct(F.greatest(done["at"], x["stop"]).alias("at"), clear.alias("out"))

    end = F.aggregate(findings, start, step, lambda x: F.concat(x["out"], F.substring(text, x["at"] + 1, F.char_length(text))))
    return F.when(F.size(findings) > 0, end).otherwise(text)


def secrets_found(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind, all spans, and a digest of those of the three basic kinds.

    Texts that an earlier run over this folder scanned by the same rules are not scanned again.
    """
    found = scan(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"), ledger(spark, folder))
    count = lambda kind: F.size(F.filter("findings", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    basic = F.filter("findings", lambda x: x["kind"].isin(*BASE))
    return found.select("doc_id", *map(count, BASE), F.sha2(listed(basic), 256).alias("base_sha256"), listed(F.col("findings")).alias("spans"))
