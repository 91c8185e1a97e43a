import functools
import itertools
import math
import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from oddslake.llm import language_model
from oddslake.llm.tables import RunTables
from tests.llm.plain import ODD, frame, lower, story, words


def test_base_score_equals_plain_python(spark):
    texts = ODD + [" ".join(story(i % 30, 20 + i)) for i in range(120)] + ["the cat sat on the mat"] * 60
    rows = language_model.score_texts(frame(spark, texts).withColumn("score", F.lit("x"))).collect()
    held = [zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))]
    tokens = [[*words(lower(t)), None] for t in texts]
    count = Counter(itertools.chain(*(t for t, h in zip(tokens, held) if not h)))
    n = sum(count.values())
    assert len(rows) == len(texts)
    for r in rows:
        t = tokens[r["doc_id"]]
        base = sum(math.log10((count[w] + 1) / (n + len(count) + 1)) for w in t)
        assert tuple(r)[1:5] == (held[r["doc_id"]], len(t), sum(count[w] > 0 for w in t), n)
        assert r["base_score"] == pytest.approx(base) and r["score"] <= 0


def test_word_order_helps_on_held_out_texts(spark):
    # Texts that walk along a fixed cycle of words, entered anywhere.
    ring = story(5, 40)
    texts = [" ".join((ring * 3)[i % 40 : i % 40 + 30]) for i in range(300)]
    rows = [r for r in language_model.score_texts(frame(spark, texts)).collect() if r["held_out"]]
    assert rows and all(r["score"] > r["base_score"] * 0.4 for r in rows)


def plain_scores(texts):
    """The whole backoff model over word tuples, in plain Python."""
    tokens = [[*words(lower(t)), None] for t in texts]
    train = [t for i, t in enumerate(tokens) if zlib.crc32(str(i).encode()) % 7 != 2]
    count = Counter(tuple(t[i : i + k]) for t in train for k in (1, 2, 3) for i in range(len(t) - k + 1))
    n = sum(map(len, train))
    size = n + sum(len(g) == 1 for g in count) + 1
    after = {}
    for g, c in count.items():
        if len(g) > 1 and c > 1:
            after.setdefault(g[:-1], []).append(g[-1])

    @functools.cache
    def chance(history, word):
        if not history:
            return (count[word,] + 1) / size
        seen = after.get(history, [])
        if word in seen:
            return (count[*history, word] - 0.75) / count[history]
        given = sum(chance(history, w) for w in seen)
        return chance(history[1:], word) * max(1e-12, 1 - given) / max(1e-12, 1 - sum(chance(history[1:], w) for w in seen))

    return [sum(math.log10(chance(tuple(t[max(0, i - 2) : i]), w)) for i, w in enumerate(t)) for t in tokens]


@pytest.mark.parametrize("word_share", [0.0, 0.004])
@pytest.mark.parametrize("share", [0.0, 0.002, 1.0])
def test_score_is_the_whole_models_whatever_tasks_hold(spark, monkeypatch, share, word_share):
    monkeypatch.setattr(language_model, "WORD_SHARE", word_share)
    ring = story(5, 12)
    texts = [None, "", *(" ".join([*(ring * 3)[i % 12 : i % 12 + 3 + i % 9], f"own{i % 50}", *story(i % 7, 4)]) for i in range(150))]
    rows = language_model.score_texts(frame(spark, texts), share).collect()
    expected = plain_scores(texts)
    assert len(rows) == len(texts)
    for r in rows:
        assert r["score"] == pytest.approx(expected[r["doc_id"]], abs=1e-6)


def test_probabilities_of_each_state_add_up_to_one(spark):
    docs = frame(spark, ["a b a", "a a b", "b a a c", "a b a c b"] * 5)
    _, _, trained = language_model.train(docs, RunTables(spark), share=0.0)
    model = language_model.Automaton(*trained["parts"])
    words = range(1, len(model.uni))
    unseen = math.log10(1 / (trained["tokens"] + trained["distinct"] + 1))
    assert len(words) == 4 and len(model.pairs) > 4
    for history in [[], *([v] for v in words), *([v, w] for v in words for w in words)]:
        spent = model.score(history)
        rest = 10 ** (model.score([*history, 0]) - spent + unseen)
        assert sum(10 ** (model.score([*history, w]) - spent) for w in words) + rest == pytest.approx(1)


def test_counted_ngrams_are_deleted_before_they_are_weighed(spark, monkeypatch):
    # The disk must not hold every step's table of all n-grams at once.
    stored, save = {}, RunTables.save

    def noted(tables, df, name):
        found = save(tables, df, name)
        stored[name] = set(tables.saved)
        return found

    monkeypatch.setattr(RunTables, "save", noted)
    assert language_model.score_texts(frame(spark, [" ".join(story(i % 3, 20)) for i in range(20)])).count() == 20
    assert "ngrams" in stored["arcs"] and "ngrams" not in stored["smoothed"]
    assert not {"ngrams", "arcs"} & stored["backs"] and not {"smoothed", "backs"} & stored["lookup"]


def test_empty_table(spark):
    assert language_model.score_texts(frame(spark, ["a"]).where("false")).count() == 0


def test_held_out_rows_that_stand_twice(spark):
    docs = frame(spark, [" ".join([*story(i % 9, 30), f"own{i}"]) for i in range(60)])
    held = docs.where(language_model.held_out())
    once, twice = ({tuple(r): 0 for r in language_model.score_texts(d).where("held_out").collect()} for d in (docs, docs.union(held)))
    assert once.keys() == twice.keys() and len(once) == held.count()
