import collections

from pyspark.sql import functions as F

from oddslake.llm import exact_dedup
from tests.llm.plain import ODD, frame, sha, story


def expected(texts):
    groups = collections.defaultdict(list)
    for i, t in enumerate(texts):
        groups[t or ""].append(i)
    return {i: (max(g), len(g), i == max(g), sha(t)) for t, g in groups.items() for i in g}


def test_groups_equal_texts_and_keeps_the_largest_id(spark):
    texts = ODD + ["copy"] * 200 + ["Copy", "copy ", "copy\n"] + [" ".join(story(i % 40, 30)) for i in range(100)]
    rows = exact_dedup.find_copies(frame(spark, texts)).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in rows} == expected(texts) and len(rows) == len(texts)


def test_colliding_keys_stay_apart(spark, monkeypatch):
    # Every text gets the same key, so all entries stand in one chain.
    monkeypatch.setattr(exact_dedup.F, "xxhash64", lambda *c: F.lit(5).cast("long"))
    texts = ["a", "b", "a", "c", None, ""]
    rows = exact_dedup.find_copies(frame(spark, texts)).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in rows} == expected(texts)


def test_full_buckets_are_split(spark):
    keys = spark.range(4000).select(F.xxhash64("id").alias("key"))
    directory = exact_dedup.split_directory(keys, 500)
    sized = keys.withColumn("slot", exact_dedup.leading_bits(F.col("key"), F.lit(exact_dedup.MAX_DEPTH))).join(directory, "slot")
    counts = sized.groupBy("depth", exact_dedup.leading_bits(F.col("key"), F.col("depth")).alias("bucket")).count().collect()
    assert sum(r["count"] for r in counts) == 4000 and max(r["count"] for r in counts) <= 500 and len(counts) >= 8


def test_empty_table_and_clashing_columns(spark):
    assert exact_dedup.find_copies(frame(spark, []).where("false")).count() == 0
    docs = frame(spark, ["a", "a"]).withColumns({c: F.lit("x") for c in ("key", "keep_id", "group_size", "slot", "chain", "kept")})
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and [r["doc_id"] for r in kept.collect()] == [1]


def test_one_of_several_identical_rows_stays(spark):
    docs = frame(spark, ["a", "b", "b"])
    kept = exact_dedup.drop_copies(docs.union(docs).union(docs.where("doc_id = 1").withColumn("text", F.lit("c"))))
    assert sorted((r["doc_id"], r["text"]) for r in kept.collect()) == [(0, "a"), (1, "c"), (2, "b")]
