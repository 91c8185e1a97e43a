"""Grouping spelling variants of words with PartEnum signatures.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  Seen as a binary vector, with one dimension per letter and
occurrence (the second ``e`` of a word is a dimension of its own), a word's
letters then differ from the other's in at most two dimensions.

The dimensions are dealt to five parts.  Two differences touch at most two
parts, so near words agree in at least three; every choice of three parts is
a signature, and near words share one of the ten.  An equi-join on signatures
finds all candidates, which are then verified.  Since one edit leaves the
first or the last three letters of a word as they were, each signature is
combined with either; this only removes pairs that are not near.
"""

from __future__ import annotations

from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddslake.llm.tables import RunTables

LETTERS = r"[A-Za-zÀ-ÿ]+"
# Shorter and rarer words are left out.
MIN_LENGTH = 6
MIN_COUNT = 5
# A near word is a word's correct form if it is this many times as frequent.
FORM_RATIO = 5
# Parts of the dimensions, and the number of parts a signature covers.
PARTS = 5
COVERED = PARTS - 2
# Letters are dealt to the parts in this order, so that each part gets frequent
# and rare ones.
BY_FREQUENCY = "etaoinsrhldcumfpgwybvkxjqz"
# Letters at either end of a word; one edit of a word of MIN_LENGTH spares one end.
END = 3


def letter_runs(docs: DataFrame) -> DataFrame:
    """One row per run of letters in the texts: doc_id and run."""
    return docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(LETTERS), F.lit(0))).alias("run"))


def lower_ascii(word: Column) -> Column:
    """Lower-case A-Z only."""
    return F.when(F.octet_length(word) == F.char_length(word), F.lower(word)).otherwise(F.translate(word, ascii_uppercase, ascii_lowercase))


def word_counts(runs: DataFrame) -> DataFrame:
    """word and n of all words long and frequent enough."""
    words = runs.where(F.char_length("run") >= MIN_LENGTH).select(lower_ascii(F.col("run")).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= MIN_COUNT)


def with_signatures(counts: DataFrame) -> DataFrame:
    """One row per word and signature, a hash, of words of at least
    MIN_LENGTH letters."""
    letters = counts.select("word", "n", F.array_sort(F.split("word", "")).alias("letters"))
    # Sorted, equal letters stand side by side: a letter's distance from the
    # first one like it numbers its occurrences.
    seen = F.transform("letters", lambda letter, i: F.struct(letter.alias("letter"), (i - F.array_position("letters", letter)).alias("occurrence")))
    dimensions = letters.select("word", "n", seen.alias("seen"))

    def part(p: int) -> Column:
        inside = F.filter("seen", lambda d: F.pmod(F.instr(F.lit(BY_FREQUENCY), d["letter"]) + 2 * d["occurrence"], F.lit(PARTS)) == p)
        return F.array_join(inside["letter"], "").alias(f"part{p}")

    ends = [F.left("word", F.lit(END)), F.right("word", F.lit(END))]
    keys = [
        F.xxhash64(F.lit(f"{chosen} {side}"), end, *[f"part{p}" for p in chosen])
        for chosen in combinations(range(PARTS), COVERED)
        for side, end in enumerate(ends)
    ]
    return dimensions.select("word", "n", *map(part, range(PARTS))).select("word", "n", F.explode(F.array(*keys)).alias("signature"))


def near_words(counts: DataFrame) -> DataFrame:
    """Both directions of every pair of near words: word, n, near, near_n."""
    signed = with_signatures(counts)
    other = signed.select(F.col("word").alias("near"), F.col("n").alias("near_n"), "signature")
    pairs = signed.join(other, "signature").where((F.col("word") < F.col("near")) & (F.levenshtein("word", "near", 1) == 1))
    pairs = pairs.drop("signature").distinct()
    return pairs.unionByName(pairs.select(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n")))


def group_variants(runs: DataFrame) -> DataFrame:
    """One row per word: word, form, root, n, n_near, form_n.

    ``runs`` has one row per occurrence, in column ``run``; null runs are
    ignored, and an empty table gives no rows.  ``form`` is the most frequent
    near word (of equally frequent ones the first by code point), if it is
    FORM_RATIO times as frequent as the word, else null.  ``root`` follows the
    forms to the last.
    """
    tables = RunTables(runs.sparkSession)
    counts = tables.save(word_counts(runs), "words")
    best = near_words(counts).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("form"))).alias("best")
    )
    found = counts.join(best, "word", "left")
    is_form = -F.col("best.rank") >= FORM_RATIO * F.col("n")
    forms = tables.save(
        found.select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, F.col("best.form")).alias("form"),
            F.when(is_form, -F.col("best.rank")).alias("form_n"),
        ),
        "forms",
    )
    # Every round doubles the steps followed.  A step multiplies the count by
    # FORM_RATIO at least, so 32 steps are more than any count allows.
    roots = forms.where("form is not null").select("word", F.col("form").alias("root"))
    for turn in range(5):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = tables.save(roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")), f"roots-{turn}")
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
