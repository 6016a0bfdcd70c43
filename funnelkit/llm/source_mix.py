"""Mixing text sources to target weights.

Sources get word targets by weight, none above twice its own size. All targets together are
a number of equal blocks of words. Sainte-Lague apportionment gives each block to the source
with the highest quotient target / (2k + 1), k being the blocks it has, and in the same way
deals a source's blocks to its shards, which are of bounded size. A seeded order of each
shard's texts then decides which blocks are taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from funnelkit.llm.text import GAP, whole, word_count
from funnelkit.sources.storage import shared_dir


def source_targets(sized: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """One row per source: source, source_size and target words.

    Sources in code point order, null last, take `weights` in turn and share `share` times all
    words. A source's target stops at `most` times its size; the excess goes to the others by weight.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*map(F.lit, weights)), F.pmod(place, F.lit(len(weights)))).cast("double")
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size")).withColumn("weight", weight)
    # filled up in the order in which sources reach their limit as the words per weight rise
    order = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    level = (share * F.sum("source_size").over(every) - F.coalesce(F.sum(most * F.col("source_size")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))) \
        / F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    # the level rises while the next source is full below it and falls once one is not
    return (sources.withColumn("level", level).withColumn("level", F.max("level").over(every))
            .withColumn("target", F.least(most * F.col("source_size"), F.col("level") * F.col("weight")))
            .select("source", "source_size", "target"))


def apportion(rows: DataFrame, group: str, key: str) -> DataFrame:
    """Sainte-Lague apportionment: one row per group and key, with the `quota` of the group's `blocks`.

    Every block goes to the highest `weight` / (2 * quota + 1), equal ones to the lowest key. Rounding each
    share gives the exact quotas of a nearby number of blocks. Only the difference, at most half a block
    per key, is then settled by quotient, so the work grows with the keys and not with the blocks.
    """
    every = Window.partitionBy(group)
    share = F.col("weight") * F.col("blocks") / F.col("_total")
    # without any weight there is nothing to apportion, and the total is null
    near = rows.withColumn("_total", F.nullif(F.sum("weight").over(every), F.lit(0))).withColumn("_near", F.coalesce(F.floor(share + 0.5), F.lit(0)))
    near = near.withColumns({"_gap": F.when(F.col("_total").isNull(), 0).otherwise(F.col("blocks") - F.sum("_near").over(every)), "_keys": F.count("*").over(every)})
    more, gap = F.col("_gap") > 0, F.abs("_gap")
    # no key gains or loses more than this before the gap is closed
    most = F.least(gap, F.ceil(F.col("weight") * (gap + F.col("_keys")) / F.col("_total")) + 1, F.when(more, gap).otherwise(F.col("_near"))).cast("int")
    steps = near.withColumn("_step", F.explode_outer(F.when(most > 0, F.sequence(F.lit(1), most))))
    quotient = F.col("weight") / (2 * F.when(more, F.col("_near") + F.col("_step")).otherwise(F.col("_near") - F.col("_step") + 1) - 1)
    # the highest quotients gain a block, or the lowest ones lose one
    place = Window.partitionBy(group).orderBy(F.when(more, -quotient).otherwise(quotient).asc_nulls_last(), F.when(more, F.col(key)).otherwise(-F.col(key)))
    moved = F.when(F.col("_step").isNotNull() & (F.row_number().over(place) <= gap), F.signum("_gap")).otherwise(0)
    return steps.withColumn("_moved", moved).groupBy(group, key).agg((F.first("_near") + F.sum("_moved")).cast("long").alias("quota"))


def mix(sized: DataFrame, targets: DataFrame, seed: int = 7, block_words: int = 16, shard_words: int = 2_000_000) -> DataFrame:
    """Adds source_size, target and taken to rows with doc_id, source and size (words), replacing columns of these names.

    `taken` is how many of the row's words the mix takes, repeats counted: at most twice `size`
    when targets are at most twice a source. The same rows, seed and block size always give the
    same result. Null sources are one source; rows without words take none.
    """
    sources = targets.select(F.col("source").alias("_of"), "source_size", "target", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())).alias("_place"))
    blocks = F.round(F.sum("target").over(Window.partitionBy()) / block_words).cast("long")
    per_source = apportion(sources.select(F.lit(0).alias("all"), "_place", F.col("target").alias("weight"), blocks.alias("blocks")), "all", "_place")
    shard = F.pmod(F.xxhash64("_order"), F.greatest(F.lit(1), F.ceil(F.col("source_size") / shard_words)))
    dealt = (sized.drop("source_size", "target", "taken").join(sources, F.col("source").eqNullSafe(F.col("_of"))).drop("_of")
             .withColumn("_order", F.xxhash64(F.lit(seed), "doc_id", "size")).withColumn("_shard", shard))
    shards = dealt.groupBy("_place", "_shard").agg(F.sum("size").alias("weight"))
    per_shard = apportion(shards.join(per_source.withColumnRenamed("quota", "blocks"), "_place"), "_place", "_shard")
    rows = Window.partitionBy("_place", "_shard")
    until = F.sum("size").over(rows.orderBy("_order", "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    placed = dealt.join(per_shard, ["_place", "_shard"]).withColumns({"_until": until, "_words": F.sum("size").over(rows)})
    words = F.least(F.col("quota") * block_words, 2 * F.col("_words"))
    passes = F.floor(words / F.col("_words"))
    rest = words - passes * F.col("_words")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - (F.col("_until") - F.col("size"))))
    taken = F.when(F.col("size") == 0, 0).otherwise(passes * F.col("size") + part)
    return placed.withColumn("taken", taken.cast("long")).drop("_place", "_order", "_shard", "quota", "_until", "_words")


def first_words(text: Column, n: Column) -> Column:
    """A text up to and with its n-th word, spacing kept."""
    pieces = F.split(text, rf"(?<={GAP[:-1]})(?=[^\x20\x09-\x0D])")
    lead = F.when(F.get(pieces, F.lit(0)).rlike(rf"^{GAP}$"), 1).otherwise(0)
    return F.array_join(F.slice(pieces, 1, (n + lead).cast("int")), "")


def take(mixed: DataFrame) -> DataFrame:
    """The mix itself: each row's text once per whole pass, and its first words for the rest of `taken`."""
    whole_passes = F.floor(F.col("taken") / F.greatest("size", F.lit(1)))
    left = F.col("taken") - whole_passes * F.col("size")
    copies = F.concat(F.array_repeat(F.lit(0).cast("long"), whole_passes.cast("int")), F.when(left > 0, F.array(left)).otherwise(F.array().cast("array<bigint>")))
    rows = mixed.withColumn("_left", F.explode(copies))
    return rows.withColumn("text", F.when(F.col("_left") > 0, first_words(F.col("text"), F.col("_left"))).otherwise(F.col("text"))).drop("_left")


def take_whole(mixed: DataFrame) -> DataFrame:
    """The mix in whole texts: each row as many times as comes nearest to `taken`. Only texts at the end of a shard's quota differ from `take`."""
    copies = F.round(F.col("taken") / F.greatest("size", F.lit(1))).cast("int")
    return mixed.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), copies))).drop("_copy")


def mixed_words(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    shared_dir(spark)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    sized = docs.select("doc_id", "source", word_count(whole()).alias("size")).checkpoint()
    return mix(sized, source_targets(sized)).select("doc_id", "size", "source_size", "target", "taken")
