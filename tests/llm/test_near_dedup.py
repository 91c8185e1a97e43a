import itertools
import random

from pyspark.sql import functions as F

from oddslake.llm import near_dedup
from tests.llm.plain import ODD, frame, lower, story, words


def plain_groups(texts, similar=85):
    sets = []
    for t in texts:
        w = words(lower(t))
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    group = list(range(len(texts)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, j in itertools.combinations(range(len(texts)), 2):
        both = len(sets[i] & sets[j])
        if both and 100 * both >= similar * (len(sets[i]) + len(sets[j]) - both):
            a, b = sorted((top(i), top(j)))
            group[b] = a
    return {i: (len(sets[i]), top(i), top(i) == i) for i in range(len(texts))}


def edited(text, seed, n):
    rng, w = random.Random(seed), list(text)
    for _ in range(n):
        w[rng.randrange(len(w))] = f"edit{rng.random()}"
    return w


def test_groups_equal_all_pairs(spark):
    texts = list(ODD[:-1])
    for base in range(12):
        origin = story(base, 40 + 60 * base)
        # From clearly similar to clearly different, and some on the border.
        texts += [" ".join(edited(origin, k, k * len(origin) // 400)) for k in range(8)]
        texts += [" ".join(origin).upper(), "\n".join(origin)]
    texts += [f"Short text {i % 5}" for i in range(20)] + ["hot copy of a text with a few words"] * 100
    random.Random(1).shuffle(texts)
    docs = frame(spark, texts).withColumn("bands", F.lit(1)).withColumn("n_shingles", F.lit("x"))
    rows = near_dedup.group_similar(docs).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in rows} == plain_groups(texts) and len(rows) == len(texts)


def test_edited_copies_meet_their_origin(spark):
    # The copies are similar to their origin, but hardly to each other.
    texts = []
    for base in range(4):
        origin = story(base, 150)
        texts += [" ".join(edited(origin, k, 2)) for k in range(120)] + [" ".join(origin)]
    expected = plain_groups(texts)
    assert sum(kept for *_, kept in expected.values()) == 4
    rows = near_dedup.group_similar(frame(spark, texts)).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in rows} == expected


def test_similar_pages_of_one_template_are_linked(spark):
    # All pages share a template and agree to 0.80; every other one has a partner
    # with which it also shares half of its own words.
    template, texts = story(0, 182), []
    for i in range(0, 600, 2):
        common = story(5000 + i, 10)
        texts += [" ".join([*template, *common, *story(9000 + i + k, 10)]) for k in range(2)]
    expected = plain_groups(texts)
    assert sum(kept for *_, kept in expected.values()) == 300
    rows = near_dedup.group_similar(frame(spark, texts)).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in rows} == expected


def test_documents_of_a_large_group_have_few_buckets(spark, monkeypatch):
    # Pages of one template, cut at different places, so that buckets differ in
    # their smallest sets; partners share half of their own words.
    from oddslake.llm.tables import RunTables

    rows, save = {}, RunTables.save

    def counted(tables, df, name):
        stored = save(tables, df, name)
        rows[name] = stored.count()
        return stored

    monkeypatch.setattr(RunTables, "save", counted)
    template, texts = story(0, 200), []
    for i in range(0, 400, 2):
        common = story(5000 + i, 14)
        texts += [" ".join([*template[i % 23 :], *common, *story(9000 + i + k, 14)]) for k in range(2)]
    groups = near_dedup.group_similar(frame(spark, texts)).collect()
    assert {r["doc_id"]: tuple(r)[1:] for r in groups} == plain_groups(texts)
    assert 0 < rows["split-buckets"] <= near_dedup.OWN_KEYS * len(texts)


def test_long_chains_are_one_group(spark):
    from oddslake.llm.tables import RunTables

    links = spark.range(60).selectExpr("id as a", "id + 1 as b").union(spark.createDataFrame([(101, 102)], "a long, b long"))
    found = {r["doc_id"]: r["component_id"] for r in near_dedup.components(links, RunTables(spark)).collect()}
    assert found == {i: 0 for i in range(61)} | {101: 101, 102: 101}


def test_empty_table_and_kept_columns(spark):
    docs = frame(spark, ["a b c d e f", "A b c d e f", None])
    assert near_dedup.group_similar(docs.where("false")).count() == 0
    kept = near_dedup.drop_similar(docs.withColumn("kept", F.lit(0)))
    assert kept.columns[-1] == "kept" and sorted(r["doc_id"] for r in kept.collect()) == [0, 2]


def test_training_keeps_one_of_documents_that_agree_to_four_fifths(spark):
    texts = []
    for base in range(40):
        origin = story(base, 204)
        # 200 shingles, of which 20 differ: 180 of 220 are common.
        texts += [" ".join(origin), " ".join([*origin[:-20], *story(1000 + base, 20)])]
    assert sum(k for *_, k in plain_groups(texts, 80).values()) == 40
    assert sum(k for *_, k in plain_groups(texts, 85).values()) == 80
    assert sorted(r["doc_id"] for r in near_dedup.drop_similar(frame(spark, texts)).collect()) == list(range(0, 80, 2))
