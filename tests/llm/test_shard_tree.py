import os
import uuid
from collections import Counter
from math import log

from pyspark.sql import functions as F

from oddslake.llm import shard_tree
from oddslake.llm.shard_tree import EVEN_TREE, with_new_region
from tests.llm.plain import ODD, frame


def shards(spark, tree, n=20_000):
    return {r[0]: r[1] for r in spark.range(n).select("id", shard_tree.shard_of(F.col("id"), tree)).collect()}


def test_shards_follow_a_descent_in_plain_python(spark):
    tree = (((1.0, 2.0), (0.0, 0.5)), ((3.0,),))
    names = {f"{r}/{k}/{p}" for r, region in enumerate(tree) for k, rack in enumerate(region) for p, _ in enumerate(rack)}
    names |= {n.rsplit("/", i)[0] for n in names for i in (1, 2)}
    rows = spark.range(200).select("id", shard_tree.shard_of(F.col("id"), tree).alias("shard"), *[F.xxhash64("id", F.lit(n)).alias(n) for n in sorted(names)])
    total = lambda node: node if isinstance(node, float) else sum(map(total, node))
    numbers = {"0/0/0": 0, "0/0/1": 1, "0/1/0": 2, "0/1/1": 3, "1/0/0": 4}
    for r in rows.collect():
        node, name = tree, ""
        while not isinstance(node, float):
            even = lambda i: ((r[f"{name}{i}"] % 2**64 >> 11) + 0.5) / 2**53
            best = min((i for i, below in enumerate(node) if total(below)), key=lambda i: -log(even(i)) / total(node[i]))
            node, name = node[best], f"{name}{best}/"
        assert r["shard"] == numbers[name[:-1]]


def test_shares_and_movement(spark):
    before, grown = shards(spark, EVEN_TREE), shards(spark, with_new_region(EVEN_TREE))
    assert all(1_050 < n < 1_450 for n in Counter(before.values()).values()) and len(set(before.values())) == 16
    moved = [grown[k] for k in before if grown[k] != before[k]]
    assert set(moved) == {16} and 1_000 < len(moved) < 1_360
    # Twice the weight for shard 0: nothing moves between the racks and shards
    # of the other region, nor between shards 1, 2 and 3.
    heavier = shards(spark, (((2.0, 1.0, 1.0, 1.0), EVEN_TREE[0][1]), EVEN_TREE[1]))
    for k, old in before.items():
        new = heavier[k]
        assert new == old or not (new >= 8 or (old in (1, 2, 3) and new in (1, 2, 3)) or (4 <= old < 8 and 4 <= new < 8))


def test_slots_and_odd_rows(spark):
    docs = frame(spark, ODD + [f"text {i}" for i in range(300)]).withColumns({"shard": F.lit("x"), "slot": F.lit("y")})
    docs = docs.union(docs.limit(20)).union(docs.withColumn("doc_id", F.lit(None).cast("long")))
    rows = shard_tree.place(docs).collect()
    assert len(rows) == docs.count()
    for shard in {r["shard"] for r in rows}:
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in rows)))
    assert len({r["shard"] for r in rows if r["doc_id"] is None}) > 8
    assert shard_tree.place(docs.where("false")).count() == 0


def test_written_shards_hold_whole_rows(spark, tmp_root):
    docs = frame(spark, ODD + [f"text {i}" for i in range(100)]).withColumn("shard", F.lit("x"))
    folder = os.path.join(tmp_root, uuid.uuid4().hex)
    shard_tree.write_shards(docs, folder)
    back = spark.read.parquet(folder)
    assert Counter(map(tuple, back.select(docs.columns).collect())) == Counter(map(tuple, docs.collect()))
    assert back.where(F.col("_shard") != shard_tree.shard_of(F.col("doc_id"))).count() == 0
