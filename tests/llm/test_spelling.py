import random
from collections import Counter

from pyspark.sql import functions as F

from oddslake.llm import spelling
from tests.llm.plain import ODD, frame, lower


def near(a: str, b: str) -> bool:
    """Whether one edit leads from a to b: what is left between the longest
    common start and end is at most one letter of each."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    start = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[start + 1 :] == b[start + 1 :] or a[start + 1 :] == b[start:] or a[start:] == b[start + 1 :]


def plain_groups(runs):
    counts = {w: n for w, n in Counter(lower(r) for r in runs if len(r) >= 6).items() if n >= 5}
    form, rows = {}, {}
    for w, n in counts.items():
        others = [v for v in counts if near(w, v)]
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 5 * n else None
        rows[w] = [len(others), form[w], form[w] and counts[form[w]]]
    found = set()
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        found.add((w, rows[w][1], root, n, rows[w][0], rows[w][2]))
    return found


def mistyped(word: str, rng: random.Random) -> str:
    at, letter = rng.randrange(len(word)), rng.choice("abeéÿ")
    return rng.choice([word[:at] + word[at + 1 :], word[:at] + letter + word[at + 1 :], word[:at] + letter + word[at:]])


def test_groups_equal_a_comparison_of_all_words(spark):
    rng = random.Random(4)
    runs = []
    for i in range(120):  # made-up words of few letters, each with a chain of misspellings
        word, n = "".join(rng.choice("abeÉÿT") for _ in range(rng.randint(6, 9))), rng.choice([700, 150, 30])
        while n >= 5:
            runs += [word] * n
            word, n = mistyped(word, rng), n // rng.choice([4, 5])
    runs += ["aaaaaa"] * 5 + ["aaaaaaa"] * 25 + ["aaaaaab"] * 25 + ["short"] * 9 + ["seldom"] * 4
    table = spark.createDataFrame([(r,) for r in runs] + [(None,)], "run string").repartition(4).withColumn("n", F.lit("x"))
    rows = spelling.group_variants(table).collect()
    assert len(rows) == len(set(rows)) and set(map(tuple, rows)) == plain_groups(runs)


def test_every_near_pair_shares_a_signature(spark):
    rng = random.Random(5)
    pairs = []
    while len(pairs) < 400:
        word = "".join(rng.choice("aabcdeéz") for _ in range(rng.randint(6, 12)))
        other = mistyped(word, rng)
        if len(other) >= 6:
            pairs.append((word, other))
    words = spark.createDataFrame([(w, 1) for w in {w for p in pairs for w in p}], "word string, n long")
    signed = {}
    for r in spelling.with_signatures(words).collect():
        signed.setdefault(r["word"], set()).add(r["signature"])
    assert all(signed[a] & signed[b] for a, b in pairs)


def test_words_of_odd_texts(spark):
    docs = frame(spark, ODD + ["Straße×Elan 'élève' ÀÉ_x1y"])
    runs = spelling.letter_runs(docs)
    assert [r["run"] for r in runs.where(f"doc_id = {len(ODD)}").collect()] == ["Straße×Elan", "élève", "ÀÉ", "x", "y"]
    assert spelling.group_variants(runs.where("false")).count() == 0
    assert ("x" * 50_000) not in {r["word"] for r in spelling.group_variants(runs).collect()}
