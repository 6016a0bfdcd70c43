"""Work by content: every distinct text once, and never again for the same version."""

from pyspark.sql import functions as F

from funnelkit.llm.digest_store import DigestStore, digest, results
from funnelkit.llm.text import whole


def test_only_missing_texts_are_worked_on(spark, scratch):
    store, worked = DigestStore(spark, scratch, "size int"), spark.sparkContext.accumulator(0)

    def measure(texts):
        def run(batches):
            for batch in batches:
                worked.add(batch.num_rows)
                yield batch
        return texts.mapInArrow(run, "digest binary, text string").select("digest", F.length("text").alias("size"))

    def sizes(rows, version):
        docs = spark.createDataFrame([(x,) for x in rows], "text string").select(digest().alias("digest"), whole().alias("text"))
        before = worked.value
        held = docs.join(results(docs, measure, version, store), "digest")
        assert {r.text: r.size for r in held.collect()} == {x or "": len(x or "") for x in rows}
        return worked.value - before

    assert sizes([], "1") == 0
    assert sizes(["a", "bb", "bb", None, ""], "1") == 3
    assert sizes(["a", "bb", None], "1") == 0
    assert sizes(["a", "ccc", "ccc"], "1") == 1
    assert sizes(["a", "ccc"], "2") == 2
    assert sizes(["a", "bb", "ccc"], "2") == 1


def test_texts_with_a_result_are_not_shuffled(spark, scratch):
    store = DigestStore(spark, scratch, "size int")
    docs = spark.range(2000).select(F.col("id").cast("string").alias("text")).select(digest().alias("digest"), whole().alias("text"))
    store.add(docs.select("digest", F.length("text").alias("size")), "1")
    plan = store.missing(docs, "1")._jdf.queryExecution().sparkPlan().toString()
    assert plan.index("Aggregate") < plan.index("BroadcastHashJoin")
