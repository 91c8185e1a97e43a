import re

import pyarrow as pa
from pyspark.sql import functions as F

from oddslake.llm import line_quality
from tests.llm.plain import ODD, frame, story, words


def plain_counts(text):
    w, text = words(text), text or ""
    grams = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
    twice = {g for g in set(grams) if grams.count(g) > 1} if len(w) < 3000 else {g for g, n in __import__("collections").Counter(grams).items() if n > 1}
    covered = {i + k for i, g in enumerate(grams) if g in twice for k in range(3)}
    seen, dup = set(), 0
    for line in text.split("\n"):
        dup += bool(words(line)) and line in seen
        seen.add(line)
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(covered))


TEXTS = ODD + [
    "a b c a b c a b",
    "\n\n a b \n a b \n a b\n#*$ %&|<>é\n x",
    "x\n\nx\n",
    "a b c\x0bd a b c",
    "x y\r\nx y\r\nx y",
    " \n\na b\na b\n",
] + [" ".join(story(i, 60)) + "\n" + " ".join(story(i, 9)) for i in range(40)]


def test_counts_equal_plain_python(spark):
    docs = frame(spark, TEXTS).withColumn("lines", F.lit(1)).withColumn("host", F.lit("x"))
    rows = line_quality.judge(docs).collect()
    assert {r["doc_id"]: tuple(r[c] for c in line_quality.COUNTS) for r in rows} == {i: plain_counts(t) for i, t in enumerate(TEXTS)}
    for r in rows:
        assert r["base_failed"] == (r["n_words"] < 50 or r["n_repeat_words"] * 2 > r["n_words"])
        assert not (r["kept"] and r["base_failed"])


def test_documents_of_boilerplate_are_rejected_and_copies_are_not(spark):
    menu = [" ".join(story(1000 + i, 40)) for i in range(2)]
    shells = ["\n".join([*menu, " ".join(story(i, 10))]) for i in range(240)]
    pages = ["\n".join([menu[0], *(" ".join(story(100 * i + k, 25)) for k in range(5))]) for i in range(60)]
    copied = ["\n".join(" ".join(story(90_000 + k, 25)) for k in range(5))] * 100
    rows = line_quality.judge(frame(spark, shells + pages + copied, ["one"] * 400), host_share=0.01, host_documents=10).collect()
    assert {r["doc_id"] for r in rows if r["kept"]} == {0, *range(240, 400)}  # one shell stays
    other = line_quality.judge(frame(spark, shells, [f"host{i}" for i in range(240)])).collect()
    assert all(r["kept"] for r in other)


def test_empty_table_and_null_source(spark):
    assert line_quality.judge(frame(spark, ["a"]).where("false")).count() == 0
    docs = frame(spark, [" ".join(story(1, 80)), None], [None, None])
    assert [r["doc_id"] for r in line_quality.drop_rejected(docs).collect()] == [0]


def test_a_long_menu_is_boilerplate_on_every_host(spark):
    texts, hosts = [], []
    for host in range(12):
        menu = [" ".join(story(5000 + 100 * host + k, 6)) for k in range(20)]
        texts += ["\n".join([*menu, " ".join(story(1000 * host + i, 12))]) for i in range(40)]
        hosts += [f"host{host}"] * 40
    rows = line_quality.judge(frame(spark, texts, hosts)).collect()
    assert not [r["doc_id"] for r in rows if r["boilerplate_words"] != 120]
    assert sorted(r["doc_id"] for r in rows if r["kept"]) == [40 * host for host in range(12)]  # the first of each host


def test_one_copy_of_an_article_stays(spark):
    """Copies that end in a line of their own, on a host of other pages."""
    article = "\n".join(" ".join(story(i, 20)) for i in range(10))
    texts = [f"{article}\n{' '.join(story(100 + i, 8))}" for i in range(40)] + [" ".join(story(500 + i, 80)) for i in range(200)]
    kept = {r["doc_id"] for r in line_quality.judge(frame(spark, texts, ["one"] * 240)).collect() if r["kept"]}
    assert kept == {0, *range(40, 240)}


def test_repeated_rows_and_joined_boilerplate(spark, monkeypatch):
    """Each row twice gives each row's own result; so does the way without broadcasts."""
    menu = [" ".join(story(1000 + i, 10)) for i in range(3)]
    texts = ["\n".join([*menu, " ".join(story(i, 10 + 3 * (i % 20)))]) for i in range(100)] + ODD
    docs = frame(spark, texts, [f"host{i % 2}" for i in range(len(texts))])
    once = sorted(map(tuple, line_quality.judge(docs).collect()))
    assert 0 < sum(r[-2] for r in once) < 100
    assert sorted(map(tuple, line_quality.judge(docs.union(docs)).collect())) == sorted(once * 2)
    monkeypatch.setattr(line_quality, "BROADCAST_BYTES", 0)
    assert sorted(map(tuple, line_quality.judge(docs).collect())) == once


def test_counts_do_not_depend_on_batches(spark):
    """Made-up texts with blank lines, in blocks of any size."""
    import random

    rng = random.Random(8)
    texts = ["".join(rng.choice(["a", "b c", "\n", "\n", " ", "\t", "é", "#"]) for _ in range(rng.randint(0, 40))) for _ in range(400)]
    for size in (1, 7, 100_000):
        found = []
        for block in line_quality.blocks(pa.array(texts), size):
            found += zip(*(c.tolist() for c in line_quality.measure_block(block)[0]))
        assert found == [plain_counts(t) for t in texts]


def test_the_first_of_edited_copies_stays(spark):
    # Two pages of one host under the same menu, each copied with one word changed.
    menu, texts = " ".join(story(1, 20)), []
    for page in range(2):
        lines = [story(10 * page + k + 2, 25) for k in range(8)]
        for i in range(60):
            copy = [list(line) for line in lines]
            copy[i % 8][i % 25] = f"edit{i}"
            texts.append("\n".join([menu, *map(" ".join, copy)]))
    kept = {r["doc_id"] for r in line_quality.judge(frame(spark, texts, ["one"] * 120)).collect() if r["kept"]}
    assert any(i < 60 for i in kept) and any(i >= 60 for i in kept)
