"""Mixing sources to target weights along a curriculum.

Each source gets a target number of words: its weighted share of all words,
at most ``MAX_REPEATS`` times its own size, with the excess shared out again
among the others.  A source's documents stand in a fixed random order; the mix
passes over them as often as the target needs, and the last pass ends where
the target is reached.

A source's weight changes over the training run as ``1 + tilt * (1 - 2 t)``
for time t from 0 to 1.  The integral of that schedule says which share of the
source's words is due by t; inverting it gives every copy of a document its
training position, and the result is range-sorted by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oddslake.llm.tables import WORD, RunTables, documents

WEIGHTS = (5.0, 2.0, 1.0)
# Above 0: more of the source early in training; below 0: more of it late.
TILTS = (0.5, 0.0, -0.5)
MAX_REPEATS = 3
# Random-order slices of a source that are summed separately, so that the
# running word count of a huge source is not computed by one task.
SLICES = 1024


def source_targets(sizes: DataFrame, tables: RunTables, weights: tuple[float, ...], tilts: tuple[float, ...], max_repeats: int) -> DataFrame:
    """One row per source: source, source_size, tilt, target.

    The targets are ``least(cap, level * weight)``.  The level rises until
    the targets add up to all words; each step fixes the sources that reach
    their cap.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    pick = lambda values: F.element_at(F.array(*map(F.lit, values)), (rank % len(values) + 1).cast("int"))
    sources = tables.save(
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .select("source", "source_size", pick(weights).alias("weight"), pick(tilts).alias("tilt")),
        "sources",
    )
    level, capped = 0.0, -1
    while True:
        full = F.lit(max_repeats) * F.col("source_size") <= F.lit(level) * F.col("weight")
        words, fixed, open_weight, now = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(full, max_repeats * F.col("source_size")).otherwise(0)),
            F.sum(F.when(full, 0.0).otherwise(F.col("weight"))),
            F.sum(full.cast("int")),
        ).first()
        if not words or not open_weight or now == capped:
            break
        level, capped = (words - fixed) / open_weight, now
    target = F.least((max_repeats * F.col("source_size")).cast("double"), F.lit(level) * F.col("weight"))
    return sources.select("source", "source_size", "tilt", target.alias("target"))


def due_time(share: Column, tilt: Column) -> Column:
    """The time by which ``share`` of a source's words is due: the inverse of
    the schedule's integral ``t + tilt * (t - t * t)``."""
    return 2 * share / (1 + tilt + F.sqrt(F.greatest(F.lit(0.0), (1 + tilt) * (1 + tilt) - 4 * tilt * share)))


def mix(
    docs: DataFrame,
    weights: tuple[float, ...] = WEIGHTS,
    tilts: tuple[float, ...] = TILTS,
    max_repeats: int = MAX_REPEATS,
    carried: tuple[str, ...] = (),
) -> DataFrame:
    """One row per document, sorted by training position.

    Columns: doc_id, size (words), source_size, target (of the source),
    taken (words the mix takes, repeats counted), position (of the first
    copy, from 0 to 1; null when nothing is taken), positions (of every copy),
    and the columns of ``docs`` named in ``carried``.

    Sources are ranked by code point with null last and get ``weights`` and
    ``tilts`` in turn.  Null and empty texts have size 0 and are never taken.
    The same documents always give the same result.
    """
    tables = RunTables(docs.sparkSession)
    sizes = docs.select(
        "doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), F.xxhash64("doc_id", F.lit("mix")).alias("turn"), *carried
    ).withColumn("slice", F.pmod("turn", F.lit(SLICES)))
    sizes = tables.save(sizes, "sizes")
    targets = source_targets(sizes, tables, weights, tilts, max_repeats)
    slices = sizes.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    before = F.sum("slice_size").over(Window.partitionBy("source").orderBy("slice")) - F.col("slice_size")
    slices = slices.withColumn("slice_start", before).alias("s")
    running = F.sum("size").over(Window.partitionBy("source", "slice").orderBy("turn", "doc_id", *carried).rowsBetween(Window.unboundedPreceding, 0))
    placed = sizes.withColumn("within", running - F.col("size")).alias("d")
    placed = placed.join(slices, F.expr("d.source <=> s.source and d.slice = s.slice")).select("d.*", "slice_start").alias("p")
    placed = placed.join(targets.alias("t"), F.expr("p.source <=> t.source")).select("p.*", "source_size", "target", "tilt")

    start = F.col("slice_start") + F.col("within")
    passes = F.floor(F.col("target") / F.greatest(F.col("source_size"), F.lit(1)))
    left_over = F.round(F.col("target") - passes * F.col("source_size") - start).cast("long")
    taken = passes * F.col("size") + F.greatest(F.lit(0), F.least(left_over, F.col("size")))
    copies = F.ceil(F.col("taken") / F.greatest(F.col("size"), F.lit(1))).cast("int")
    share = lambda i: F.least(F.lit(1.0), (i * F.col("source_size") + F.col("start")) / F.greatest(F.col("target"), F.lit(1e-9)))
    result = placed.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"), "tilt", start.alias("start"), *carried)
    result = result.withColumn(
        "positions",
        F.when(copies > 0, F.transform(F.sequence(F.lit(0), copies - 1), lambda i: due_time(share(i), F.col("tilt")))).otherwise(
            F.array().cast("array<double>")
        ),
    )
    result = result.select("doc_id", "size", "source_size", "target", "taken", F.get("positions", F.lit(0)).alias("position"), "positions", *carried)
    return tables.save(result, "mix").orderBy("position", "doc_id")


def training_order(docs: DataFrame, **options) -> DataFrame:
    """The documents in training order, each as often as the mix takes it.

    Texts stay whole: a document of which the last pass takes less than half
    is left out of that pass.  The columns are those of ``docs``.  A row that
    stands in the table several times is taken that many times as often.
    """
    whole = F.round(F.col("taken") / F.greatest(F.col("size"), F.lit(1))).cast("int")
    # Rows can share an id; the text and source tell them apart.
    rows = docs.withColumn("_row", F.xxhash64("text", "source"))
    turns = mix(rows, carried=("_row",), **options).select("doc_id", "_row", F.explode(F.slice("positions", F.lit(1), whole)).alias("_position"))
    return rows.dropDuplicates(["doc_id", "_row"]).join(turns, ["doc_id", "_row"]).orderBy("_position", "doc_id").select(docs.columns)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Mix all documents: how many words of each are taken, and when."""
    return mix(documents(spark, root))
