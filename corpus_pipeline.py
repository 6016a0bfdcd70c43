"""Prepares the documents table for training, stage by stage.

Every stage is a function of (spark, docs, folder): it gets what the stage before it kept and
returns documents again; the last adds their token ids. `folder` holds the labels.

All other columns pass through unchanged, whatever their names, except n_chars where the text changes. Null
texts are empty and fail the quality rules; null sources are one source. Repeated rows are near duplicates of
each other. Tables without rows stay empty.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.llm import near_duplicates, piece_codec, quality_rules, secret_scan, source_mix
from funnelkit.llm.text import whole, word_count
from funnelkit.sources.storage import shared_dir


def packed(docs: DataFrame, *used: str) -> DataFrame:
    """The columns that an operator works on, and all others in one, so that it cannot mistake them for its own."""
    return docs.select(*used, F.struct(F.lit(0).alias("_"), *(c for c in docs.columns if c not in used)).alias("_rest"))


def unpacked(rows: DataFrame, like: DataFrame, *used: str) -> DataFrame:
    """The columns of `like` from packed rows, with n_chars of the text they have now."""
    kinds = {f.name: f.dataType for f in like.schema}
    of = {"n_chars": F.char_length("text").cast(kinds["n_chars"])} | {c: F.col(c) for c in used}
    return rows.select(*(of.get(c, F.col("_rest")[c]).alias(c) for c in like.columns))


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the learned quality rules keep."""
    judged = quality_rules.judge(packed(docs, "doc_id", "text"), spark.read.parquet(f"{folder}/labels.parquet"))
    return unpacked(judged.where("kept"), docs, "doc_id", "text")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, by five-word n-grams and a similarity of 0.8."""
    groups = near_duplicates.group_near_duplicates(docs.select("doc_id", "text"))
    leading = groups.where("leads").select(F.col("doc_id").alias("_id"), F.col("text_id").alias("_text")).distinct()
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64(whole()) == F.col("_text"))
    return docs.join(leading, same, "left_semi").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with each secret replaced by its kind in square brackets."""
    found = secret_scan.scan(packed(docs, "text"))
    return unpacked(found.withColumn("text", secret_scan.masked(F.col("text"), F.col("findings"))), docs, "text")


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Whole documents, left out, kept or repeated as their source's target asks."""
    sized = packed(docs, "doc_id", "source", "text").withColumn("size", word_count(whole()))
    mixed = source_mix.mix(sized, source_mix.source_targets(sized.select("source", "size")))
    return unpacked(source_mix.take_whole(mixed), docs, "doc_id", "source", "text")


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with the ids of their SentencePiece pieces; TOKENIZER_DIR names the vocabulary's folder."""
    pieces = piece_codec.Pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return piece_codec.encode(docs, pieces)


STAGES = [
    ("quality rules", drop_low_quality),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("secret scans", mask_secrets),
    ("mixing sources to target weights", mix_to_weights),
    ("SentencePiece encoding and decoding", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents of `folder`; each stage's result is a Parquet table in the shared folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    base = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for place, (_, stage) in enumerate(STAGES):
        path = f"{base}/{place}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
