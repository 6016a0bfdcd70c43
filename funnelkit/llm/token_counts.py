"""Token counts with a cache keyed by content and tokenizer.

The digest of a text and the digest of the tokenizer file name a count. Texts are joined to the
stored counts by digest; only distinct texts that have none are encoded, and their counts are
added to the store.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from funnelkit.llm.arrays import blocks
from funnelkit.llm.digest_store import DigestStore, digest, results
from funnelkit.llm.text import whole
from funnelkit.sources.storage import job_dir


class Tokenizer:
    """A tokenizer file by its bytes, so that tasks need no file of their own."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.content = file.read()
        self.kind = path.rpartition(".")[2]
        self.version = hashlib.sha256(self.content).hexdigest()

    def counter(self):
        """A function from texts to their numbers of tokens, without added special tokens."""
        if self.kind == "model":
            from sentencepiece import SentencePieceProcessor
            model = SentencePieceProcessor(model_proto=self.content)
            return lambda texts: [len(x) for x in model.encode(texts, num_threads=1)]
        from tokenizers import Tokenizer as Fast
        fast = Fast.from_str(self.content.decode())
        fast.no_padding()
        fast.no_truncation()
        return lambda texts: [len(x.ids) for x in fast.encode_batch(texts, add_special_tokens=False)]


def cache(spark: SparkSession, folder: str) -> DigestStore:
    """The stored counts of the texts of one input folder."""
    return DigestStore(spark, job_dir(spark, "token_counts", folder), "n_tokens long")


def count_tokens(docs: DataFrame, tokenizer: Tokenizer, known: DigestStore | None = None) -> DataFrame:
    """`docs` with n_tokens of `text`, which replaces a column of that name.

    With a cache, only texts that it lacks for this tokenizer are encoded, and it takes in their counts.
    A null text is an empty one. Rows with equal texts share one count.
    """
    model = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = model.value.counter()
        for block in blocks(batches, "text", 1 << 20):
            sizes = np.array(count(block.column("text").to_pylist()), np.int64)
            yield pa.RecordBatch.from_arrays([block.column("digest"), pa.array(sizes)], ["digest", "n_tokens"])

    counts = results(docs.select(digest().alias("digest"), whole().alias("text")),
                     lambda texts: texts.mapInArrow(run, "digest binary, n_tokens long"), tokenizer.version, known)
    named = docs.drop("n_tokens").withColumn("_digest", digest())
    return named.join(counts.withColumnRenamed("digest", "_digest"), "_digest").drop("_digest")


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of `limit` tokens.

    Texts that an earlier run over this folder counted with the same tokenizer are not encoded again.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", F.octet_length(whole()).cast("long").alias("n_bytes"))
    return count_tokens(docs, Tokenizer(path), cache(spark, folder)).select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
