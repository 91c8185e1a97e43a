"""Near-duplicate documents by MinHash.

A document's set holds its distinct five-word shingles.  One permutation
hashing puts the shingles' hashes into ``BINS`` bins and keeps the least of
each bin; an empty bin borrows the value of a full one, chosen by the bin's own
fixed random order (optimal densification).  Bands of ``BAND`` bins are
buckets.  Within a bucket every document is compared with two centres only, so
the number of pairs grows with the number of documents, not with its square.
One centre is the bucket's most typical document: edited copies resemble what
they were made from more than each other.  The other differs from band to band,
so that two similar documents meet directly or through others.  Pairs are
confirmed on the full sets, and linked documents form groups.

Pages of one template share buckets without being similar enough, and may hide
two that are.  A bucket whose documents are still in several groups is therefore
split once more, by MinHash of the shingles that each has and the bucket's
smallest set lacks.  Two similar documents are both similar to the smallest set,
or share such a shingle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddslake.llm.tables import RunTables, documents, join_groups
from oddslake.llm.words import LOWER, blocks, mixed, windows

SHINGLE = 5
BINS = 256
BAND = 8
# Least similarity of linked documents, in hundredths: when groups are
# reported, and when one document of each group is kept for training.
SIMILAR = 85
SIMILAR_IN_TRAINING = 80
# Keys by which a document of a split bucket meets others.
OWN_KEYS = 8

# Row i: the order in which empty bin i looks for a full one.
BORROW = np.argsort(np.random.default_rng(5).random((BINS, BINS)), axis=1)
# The bins in the orders in which they are cut into bands.  Below 85 hundredths
# one order would miss about three in a thousand similar pairs.
ORDERS = np.stack([np.arange(BINS), np.random.default_rng(6).permutation(BINS)])
PLACE = np.arange(1, BINS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
OWN = np.random.default_rng(7).integers(1, 2**63, (OWN_KEYS, 1), dtype=np.uint64)


def shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text.  A text of fewer than
    five words has one shingle, all its words; a text without words none."""
    for block in blocks(texts):
        hashes = block.word_hashes(LOWER)
        every = windows(hashes, SHINGLE)
        for a, b in zip(block.first[:-1].tolist(), block.first[1:].tolist()):
            if b - a >= SHINGLE:
                yield np.unique(every[a : b - SHINGLE + 1])
            else:
                yield windows(hashes[a:b], b - a) if b > a else every[:0]


def bands(shingles: np.ndarray, orders: int = 1) -> np.ndarray:
    """Band hashes of a set that is not empty, for each order of the bins."""
    number = (shingles >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    full, least = np.unique(number, return_index=True)  # sorted: the first is the least
    values = np.zeros(BINS, np.uint64)
    values[full] = shingles[least]
    if len(full) < BINS:
        held = np.zeros(BINS, bool)
        held[full] = True
        empty = np.flatnonzero(~held)
        order = BORROW[empty]
        values[empty] = values[order[np.arange(len(empty)), held[order].argmax(axis=1)]]
    return mixed(mixed(values + PLACE)[ORDERS[:orders]].reshape(-1, BAND).sum(axis=1))


def sketch(docs: DataFrame, orders: int = 1) -> DataFrame:
    """One row per document: doc_id, n_shingles, set_high and set_low (a
    128-bit digest of the set), bands."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                size, high, low, keys = [], [], [], []
                for shingles in shingle_sets(part.column(1)):
                    size.append(len(shingles))
                    high.append(int(mixed(shingles).sum(dtype=np.uint64).view(np.int64)))
                    low.append(int(mixed(shingles + np.uint64(99)).sum(dtype=np.uint64).view(np.int64)))
                    keys.append(bands(shingles, orders).view(np.int64) if len(shingles) else np.zeros(0, np.int64))
                columns = [part.column(0), *(pa.array(x, pa.int64()) for x in (size, high, low)), pa.array(keys, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_high", "set_low", "bands"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, n_shingles long, set_high long, set_low long, bands array<long>")


def shared_buckets(sets: DataFrame) -> DataFrame:
    """Every document's buckets that others share: doc_id, n_shingles, bucket, turn.

    ``sets`` has one row per different set.
    """
    rows = sets.select("doc_id", "n_shingles", F.posexplode("bands").alias("band", "key"))
    rows = rows.select("doc_id", "n_shingles", F.xxhash64("band", "key").alias("bucket"), F.xxhash64("doc_id", "band").alias("turn"))
    return rows.join(rows.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1"), "bucket")


def candidate_pairs(rows: DataFrame) -> DataFrame:
    """Each document with the centres of each of its buckets: a, b.

    The first centre is the document that meets the most others in all of its
    buckets, the second the one with the least ``turn``.
    """
    rows = rows.join(rows.groupBy("doc_id").agg(F.sum("n").alias("met")), "doc_id")
    centres = rows.groupBy("bucket").agg(
        F.min_by("doc_id", F.struct(-F.col("met"), "doc_id")).alias("typical"), F.min_by("doc_id", F.struct("turn", "doc_id")).alias("other")
    )
    pairs = rows.select("doc_id", "bucket").join(centres, "bucket").select("doc_id", F.explode(F.array("typical", "other")).alias("b"))
    return pairs.where("doc_id != b").select(F.least("doc_id", "b").alias("a"), F.greatest("doc_id", "b").alias("b")).distinct()


def own_keys(shingles: np.ndarray, other: np.ndarray) -> np.ndarray:
    """MinHash of the shingles that ``other`` lacks; none if it has them all."""
    own = np.setdiff1d(shingles, other, assume_unique=True)
    return mixed(own + OWN).min(axis=1) if len(own) else own


def compare(pairs: DataFrame, docs: DataFrame, similar: int, keys: bool = False) -> DataFrame:
    """Judge pairs on their full shingle sets: a, b, linked, own (with
    ``keys``, those of b against a)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                linked, own = [], []
                for x, y in zip(shingle_sets(part.column(2)), shingle_sets(part.column(3))):
                    both = len(np.intersect1d(x, y, assume_unique=True))
                    linked.append(100 * both >= similar * (len(x) + len(y) - both) > 0)
                    own.append(own_keys(y, x).view(np.int64) if keys else None)
                columns = [part.column(0), part.column(1), pa.array(linked, pa.bool_()), pa.array(own, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, ["a", "b", "linked", "own"])

    texts = docs.select("doc_id", "text")
    first, second = (texts.select(F.col("doc_id").alias(k), F.col("text").alias(f"text_{k}")) for k in "ab")
    joined = pairs.join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b")
    return joined.mapInArrow(run, "a long, b long, linked boolean, own array<long>")


def between_groups(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """The pairs whose documents are in different components."""
    of = lambda k: groups.select(F.col("doc_id").alias(k), F.col("component_id").alias(f"group_{k}"))
    known = pairs.join(of("a"), "a", "left").join(of("b"), "b", "left")
    return known.where(F.coalesce("group_a", "a") != F.coalesce("group_b", "b")).select(pairs.columns)


def own_buckets(judged: DataFrame) -> DataFrame:
    """The buckets of each document's own shingles: doc_id, bucket, turn.

    A document of a large group is compared with the smallest set of each of its
    buckets.  These lack much the same of its shingles, so most keys repeat, and
    each is taken once.
    """
    keys = F.array_distinct(F.flatten(F.collect_list("own")))
    rows = judged.groupBy(F.col("b").alias("doc_id")).agg(keys.alias("keys")).select("doc_id", F.explode("keys").alias("bucket"))
    return rows.withColumn("turn", F.xxhash64("doc_id", "bucket"))


def split_buckets(rows: DataFrame, groups: DataFrame, docs: DataFrame, similar: int, tables: RunTables) -> DataFrame:
    """Links between components that the centres of buckets did not show: a, b.

    ``groups`` holds the components found so far.  Buckets within one of them
    have nothing to add, nor have those of three documents, whose centres met
    all others.
    """
    rows = rows.join(groups, "doc_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    several = F.min("component_id") != F.max("component_id")
    mixed_up = rows.where("n > 3").groupBy("bucket").agg(several.alias("several"), F.min_by("doc_id", F.struct("n_shingles", "doc_id")).alias("a"))
    against = rows.join(mixed_up.where("several"), "bucket").where("doc_id != a").select("a", F.col("doc_id").alias("b")).distinct()
    judged = tables.save(compare(against, docs, similar, keys=True), "against-smallest")
    parts = tables.save(own_buckets(judged), "own-buckets").join(groups, "doc_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))
    open_parts = parts.groupBy("bucket").agg(F.count("*").alias("n"), several.alias("several")).where("several").drop("several")
    pairs = between_groups(candidate_pairs(tables.save(parts.join(open_parts, "bucket"), "split-buckets")), groups)
    later = compare(tables.save(pairs, "split-pairs"), docs, similar).where("linked").select("a", "b")
    return between_groups(judged.where("linked").select("a", "b"), groups).union(later)


def components(links: DataFrame, tables: RunTables, name: str = "links") -> DataFrame:
    """One row per linked document: doc_id, component_id, the smallest id
    reachable.

    Every document points to the least id it knows; in each round it takes
    over what its neighbours and its own target point to, until none changes.
    """
    both = tables.save(links.select("a", "b").union(links.select("b", "a")).distinct(), name)
    labels = tables.save(both.groupBy(F.col("a").alias("doc_id")).agg(F.least(F.min("b"), F.first("a")).alias("component_id")), f"{name}-labels-0")
    turn, changed = 0, not labels.isEmpty()
    while changed:
        turn += 1
        near = both.join(labels, both.b == labels.doc_id).groupBy("a").agg(F.min("component_id").alias("near"))
        seen = labels.join(near, labels.doc_id == near.a).select("doc_id", "component_id", F.least("component_id", "near").alias("seen"))
        further = labels.select(F.col("doc_id").alias("seen"), F.col("component_id").alias("further"))
        after = seen.join(further, "seen").select("doc_id", F.least("seen", "further").alias("component_id"), (F.least("seen", "further") != F.col("component_id")).alias("changed"))
        after = tables.save(after, f"{name}-labels-{turn}")
        changed = not after.where("changed").isEmpty()
        labels = after.drop("changed")
    return labels


def group_similar(docs: DataFrame, similar: int = SIMILAR) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, kept.

    Documents with equal sets count as one while pairs are sought, so exact
    copies cost nothing.  Null texts and texts without words are linked with
    nothing.  Other columns of ``docs`` are ignored.
    """
    tables = RunTables(docs.sparkSession)
    sketches = tables.save(sketch(docs, 1 if similar >= SIMILAR else len(ORDERS)), "sketches")
    same = ["set_high", "set_low", "n_shingles"]
    sets = tables.save(
        sketches.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("bands").alias("bands")), "sets"
    )
    rows = tables.save(shared_buckets(sets), "shared-buckets")
    pairs = tables.save(candidate_pairs(rows), "pairs")
    links = tables.save(compare(pairs, docs, similar).where("linked").select("a", "b"), "confirmed")
    found = components(links, tables)
    more = tables.save(split_buckets(rows, found, docs, similar, tables), "confirmed-later")
    if not more.isEmpty():
        found = components(links.union(more), tables, "all-links")
    groups = sets.select(*same, "doc_id", "copies").join(found, "doc_id", "left")
    groups = groups.select(*same, "copies", F.coalesce("component_id", "doc_id").alias("component_id"))
    return attach(sketches.select("doc_id", *same), groups, same)


def attach(sketches: DataFrame, groups: DataFrame, same: list[str]) -> DataFrame:
    """Give every document the group of its set; one without words is its own."""
    found = join_groups(sketches.where("n_shingles > 0"), groups, same, "copies").select("doc_id", "n_shingles", "component_id")
    alone = sketches.where("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return found.union(alone).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_similar(docs: DataFrame, similar: int = SIMILAR_IN_TRAINING) -> DataFrame:
    """One document of each group, with its columns unchanged.

    Rows without an id are left out; rows that share one share its verdict.
    """
    return docs.join(group_similar(docs, similar).where("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents by similarity of their shingle sets."""
    return group_similar(documents(spark, root))
