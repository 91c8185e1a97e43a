import random

from pyspark.sql import functions as F

from oddslake.llm import repeated_passages
from tests.llm.plain import ODD, frame, story, words


def plain_removal(texts, size=20):
    seen, result = set(), {}
    for i, t in enumerate(texts):
        w = words(t)
        gone = set()
        for k in range(len(w) - size + 1):
            window = tuple(w[k : k + size])
            if window in seen:
                gone.update(range(k, k + size))
            seen.add(window)
        result[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return result


def check(spark, texts):
    rows = repeated_passages.remove_repeats(frame(spark, texts).withColumn("start", F.lit("x"))).collect()
    assert len(rows) == len(texts) and {r["doc_id"]: tuple(r)[1:] for r in rows} == plain_removal(texts)


def test_equals_plain_python(spark, monkeypatch):
    rng = random.Random(3)
    passages = [story(i, rng.choice([19, 20, 21, 40, 90])) for i in range(12)]
    texts = list(ODD)
    for i in range(150):
        parts = [story(1000 + i, rng.randrange(40)), *rng.sample(passages, rng.randrange(4)), story(5000 + i, rng.randrange(30))]
        texts.append(rng.choice([" ", "\n", "  "]).join(" ".join(p) for p in parts))
    texts += [" ".join(passages[3] * 3), " ".join(story(9, 30_000)), " ".join(["go"] * 100), "é " * 45]
    rng.shuffle(texts)
    check(spark, texts)
    monkeypatch.setattr(repeated_passages, "BUCKET_BYTES", 20_000)  # many buckets
    check(spark, texts)


def test_one_passage_in_most_documents(spark):
    check(spark, [" ".join([*story(i, 5), *story(7, 60)]) for i in range(400)] + ["copy of a text " * 20] * 200)


def test_empty_table(spark):
    assert repeated_passages.remove_repeats(frame(spark, ["a"]).where("false")).count() == 0


def test_rows_without_ids_and_repeated_rows(spark):
    first, second = " ".join(story(1, 30)), " ".join(story(2, 30))
    rows = [(None, first), (None, first), (4, first), (4, first), (5, f"{second} {first}"), (6, second), (6, "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for parts in (1, 4):
        found = repeated_passages.remove_repeats(docs.repartition(parts)).collect()
        removed = sorted((r["doc_id"] or 0, r["n_words"], r["n_removed"]) for r in found)
        assert removed == [(0, 30, 0), (0, 30, 0), (4, 30, 0), (4, 30, 0), (5, 60, 30), (6, 1, 1), (6, 30, 30)]
