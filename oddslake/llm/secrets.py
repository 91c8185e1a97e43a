"""Finding secrets: fixed patterns, and character Markov models.

Three patterns find assigned passwords and tokens, access key ids and long
hexadecimal strings.  Beyond them, every long token that mixes letters and
digits is judged by two character Markov models, one of random strings and
one of ordinary identifiers: it is reported as ``random`` when the first model
explains it better by ``MARGIN`` in log-likelihood.

The models are trained on labelled samples: random strings are the values the
patterns found and generated ones in common alphabets; ordinary identifiers
are the long words of ``SAMPLE_DOCS`` documents.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oddslake.llm.tables import RunTables, documents, text_or_empty

# Kind, pattern, group that holds the value, least length of the value.
# Kinds in the order in which equal starts are listed.
PATTERNS = [
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
    ("access", r"AKIA[A-Z0-9]{16,}", 0, 20),
    ("hex", r"[0-9a-f]{24,}+", 0, 24),
    ("random", r"[A-Za-z0-9+/_=-]{20,}+", 0, 20),
]
BASE_KINDS = [kind for kind, *_ in PATTERNS if kind != "random"]
# Least log-likelihood ratio, in nats, of a reported random string.
MARGIN = 12.0
# Documents whose long words train the model of ordinary identifiers.
SAMPLE_DOCS = 2000
# Generated random strings per alphabet.
GENERATED = 3000


def pattern_spans(docs: DataFrame) -> DataFrame:
    """All pattern matches: doc_id, text_key, kind, rank, start, end, value.

    Positions count code points; matches of one kind are leftmost and do not
    overlap.  Rows with the same id and text have their matches listed once.  A match's start is the summed length of everything before it:
    the pieces between matches and the earlier matches.
    """
    found = [
        F.struct(
            F.lit(rank).alias("rank"),
            F.when(F.col("text").rlike(pattern), F.transform(F.split("text", pattern, -1), F.length)).alias("gaps"),
            F.when(F.col("text").rlike(pattern), F.regexp_extract_all("text", F.lit(pattern), F.lit(0))).alias("hits"),
            F.when(F.col("text").rlike(pattern), F.regexp_extract_all("text", F.lit(pattern), F.lit(group))).alias("values"),
        )
        for rank, (_, pattern, group, _) in enumerate(PATTERNS)
    ]
    match = ["doc_id", "text_key", "rank"]
    rows = docs.select("doc_id", "text_key", F.explode(F.array(*found)).alias("f")).where("f.hits is not null")
    # The last gap has no match after it, so its row has a null hit.
    rows = rows.select("doc_id", "text_key", "f.rank", F.posexplode(F.arrays_zip("f.gaps", "f.hits", "f.values")).alias("i", "m"))
    rows = rows.where("m.hits is not null").select(*match, "i", F.col("m.gaps").alias("gap"), F.length("m.hits").alias("width"), F.col("m.values").alias("value"))
    # Dealt out once, for both steps.
    rows = rows.repartition(*match).dropDuplicates([*match, "i"])
    done = Window.partitionBy(match).orderBy("i").rowsBetween(Window.unboundedPreceding, 0)
    end = F.sum(F.col("gap") + F.col("width")).over(done)
    kinds = F.array(*[F.lit(kind) for kind, *_ in PATTERNS])
    least = F.array(*[F.lit(length) for *_, length in PATTERNS])
    spans = rows.select("doc_id", "text_key", F.get(kinds, "rank").alias("kind"), "rank", (end - F.col("width")).alias("start"), end.alias("end"), "value")
    mixed = F.col("value").rlike("[0-9]") & F.col("value").rlike("[A-Za-z]")
    return spans.where((F.length("value") >= F.get(least, "rank")) & ((F.col("kind") != "random") | mixed))


def labelled_samples(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Training strings: value, random (1 for random strings, 0 for ordinary)."""
    spark = docs.sparkSession
    digest = F.sha2(F.col("id").cast("string"), 256)
    packed = F.base64(F.unhex(digest))
    made = spark.range(GENERATED).select(F.explode(F.array(digest, packed, F.upper(packed), F.lower(packed))).alias("value"))
    known = spans.where(F.col("kind").isin(BASE_KINDS)).select("value")
    chosen = docs.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS)
    words = docs.join(F.broadcast(chosen), "doc_id", "left_semi").distinct().select(F.explode(F.regexp_extract_all("text", F.lit("[A-Za-z_-]{6,}"), F.lit(0))).alias("value"))
    return made.union(known).withColumn("random", F.lit(1)).union(words.withColumn("random", F.lit(0)))


def train_ratios(samples: DataFrame) -> list[float]:
    """Log-ratio of the two models for each pair of ASCII characters, at
    position ``128 * first + second``.  At most 2 * 128 * 128 counts reach
    the driver, whatever the samples' size."""
    at = F.explode(F.sequence(F.lit(1), F.length("value") - 1))
    pairs = samples.where(F.length("value") > 1).select("random", "value", at.alias("i"))
    code = lambda i: F.ascii(F.substring("value", i, 1))
    pairs = pairs.select("random", code(F.col("i")).alias("a"), code(F.col("i") + 1).alias("b")).where("a < 128 and b < 128")
    counts = {(r["random"], r["a"], r["b"]): r["n"] for r in pairs.groupBy("random", "a", "b").agg(F.count("*").alias("n")).collect()}
    seen: dict[tuple[int, int], int] = {}
    for (label, a, _), n in counts.items():
        seen[label, a] = seen.get((label, a), 0) + n
    chance = lambda label, a, b: (counts.get((label, a, b), 0) + 0.5) / (seen.get((label, a), 0) + 0.5 * 66)
    return [round(math.log(chance(1, a, b) / chance(0, a, b)), 4) for a in range(128) for b in range(128)]


def log_ratio(value: Column, ratios: list[float]) -> Column:
    """Sum of the pairs' log-ratios along a string of ASCII characters."""
    table = F.from_json(F.lit(json.dumps(ratios)), "array<double>")
    code = lambda i: F.ascii(F.substring(value, i, F.lit(1)))
    step = lambda total, i: total + F.get(table, code(i) * 128 + code(i + 1))
    return F.aggregate(F.sequence(F.lit(1), F.length(value) - 1), F.lit(0.0), step)


def text_key() -> Column:
    return F.xxhash64(text_or_empty()).alias("text_key")


def find_secrets(docs: DataFrame) -> DataFrame:
    """All reported spans: doc_id, text_key, kind, rank, start, end, value.

    A ``random`` span that overlaps a pattern's span is left out.  Null and
    empty texts have no spans.  ``text_key`` tells rows with the same id and
    different texts apart; equal rows have their spans listed once.
    """
    tables = RunTables(docs.sparkSession)
    docs = docs.select("doc_id", text_or_empty().alias("text"), text_key())
    spans = tables.save(pattern_spans(docs), "spans")
    ratios = train_ratios(labelled_samples(docs, spans))
    base = F.col("kind") != "random"
    by_start = Window.partitionBy("doc_id", "text_key").orderBy("start", F.col("rank").desc())
    earlier = F.max(F.when(base, F.col("end"))).over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    later = F.min(F.when(base, F.col("start"))).over(by_start.rowsBetween(1, Window.unboundedFollowing))
    alone = F.coalesce(earlier <= F.col("start"), F.lit(True)) & F.coalesce(later >= F.col("end"), F.lit(True))
    judged = spans.withColumn("alone", alone)
    return judged.where(base | (F.col("alone") & (log_ratio(F.col("value"), ratios) >= MARGIN))).drop("alone")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """One row per document with its secrets' counts and positions.

    ``spans`` lists kind:start:end by start, then kind; ``base_sha256`` is the
    digest of the same list without the ``random`` spans.
    """
    docs = documents(spark, root)
    item = F.struct("start", "rank", F.concat_ws(":", "kind", "start", "end").alias("text"))
    of = lambda kind: F.count(F.when(F.col("kind") == kind, 1)).alias(f"n_{kind}")
    listed = find_secrets(docs).groupBy("doc_id", "text_key").agg(*map(of, [*BASE_KINDS, "random"]), F.array_sort(F.collect_list(item)).alias("items"))
    base_rank = len(BASE_KINDS)
    joined = lambda items: F.coalesce(F.array_join(F.transform(items, lambda x: x["text"]), ","), F.lit(""))
    count = lambda kind: F.coalesce(f"n_{kind}", F.lit(0)).alias(f"n_{kind}")
    return docs.select("doc_id", text_key()).join(listed, ["doc_id", "text_key"], "left").select(
        "doc_id",
        *map(count, BASE_KINDS),
        F.sha2(joined(F.filter("items", lambda x: x["rank"] < base_rank)), 256).alias("base_sha256"),
        joined(F.col("items")).alias("spans"),
        count("random"),
    )
