import pytest
from pyspark.sql import functions as F

from oddslake.llm import source_mix
from tests.llm.plain import ODD, frame, story, words


def plain_targets(sizes):
    """Share out all words by weight; fix sources at their cap one by one."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    left, free, target = sum(sizes.values()), set(order), {}
    while free:
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] >= 3 * sizes[s]}
        if not over:
            return target | {s: level * weight[s] for s in free}
        for s in over:
            target[s] = 3.0 * sizes[s]
            left -= target[s]
        free -= over
    return target


def test_targets_and_taken_words(spark):
    sources = ["b", "a", None, "c", "Z", "é"]
    texts = ODD + [" ".join(story(i, 10 + 40 * (i % 7))) for i in range(300)]
    by = [sources[min(i % 17, 5)] for i in range(len(texts))]
    rows = source_mix.mix(frame(spark, texts, by)).collect()
    sizes = {s: sum(len(words(t)) for t, o in zip(texts, by) if o == s) for s in set(by)}
    target = plain_targets(sizes)
    assert len(rows) == len(texts)
    taken = dict.fromkeys(sizes, 0)
    for r in rows:
        s = by[r["doc_id"]]
        assert r["size"] == len(words(texts[r["doc_id"]])) and r["source_size"] == sizes[s]
        assert r["target"] == pytest.approx(target[s]) and 0 <= r["taken"] <= 3 * r["size"]
        taken[s] += r["taken"]
    assert all(abs(taken[s] - target[s]) <= 1 for s in sizes)
    again = source_mix.mix(frame(spark, texts, by).repartition(5)).collect()
    assert sorted(map(tuple, again), key=str) == sorted(map(tuple, rows), key=str)


def test_positions_follow_the_schedule(spark):
    times = [r[0] for r in spark.range(11).select(source_mix.due_time(F.col("id") / 10, F.lit(0.5))).collect()]
    assert times[0] == 0 and times[-1] == pytest.approx(1)
    for i, t in enumerate(times):  # the schedule's integral leads back to the share
        assert t + 0.5 * (t - t * t) == pytest.approx(i / 10)


def test_training_order_keeps_columns_and_whole_texts(spark):
    docs = frame(spark, [" ".join(story(i, 50)) for i in range(60)] + [None], ["a", "b", "c"] * 20 + [None]).withColumn("size", F.lit(1)).withColumn("position", F.lit("x"))
    rows = source_mix.training_order(docs)
    texts = {r["text"] for r in docs.collect()}
    assert rows.columns == docs.columns and 40 <= rows.count() <= 80 and {r["text"] for r in rows.collect()} <= texts
    assert source_mix.mix(docs.where("false")).count() == 0
    assert source_mix.mix(docs.where("text is null")).collect()[0]["taken"] == 0


def test_repeated_rows_are_not_multiplied(spark):
    docs = frame(spark, [" ".join(story(i, 50)) for i in range(30)], ["a"] * 30)
    assert source_mix.training_order(docs.union(docs).union(docs)).count() == 90
    other = docs.withColumn("text", F.reverse("text"))
    assert source_mix.training_order(docs.union(other)).distinct().count() == 60
