"""Exact deduplication with an extendible-hash index on shared files.

Every text has a 64-bit key.  The directory maps the leading bits of a key to
a bucket: it starts with one bucket and doubles, splitting buckets that hold
more than ``bucket_keys`` distinct keys.  The index is stored in key order in
the cluster's shared folder, so each file owns a range of buckets.  Under one
key the index keeps a chain with one entry per different text; texts are
compared byte by byte when the chain is built, so two texts with the same key
never merge.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from oddslake.llm.tables import RunTables, documents, join_groups, text_or_empty

# Most leading bits the directory can use: at most 4,096 directory entries.
MAX_DEPTH = 12
# Distinct keys that a bucket holds before it is split.
BUCKET_KEYS = 100_000


def leading_bits(key: Column, depth: int | Column) -> Column:
    """The first ``depth`` bits of a 64-bit key, as a number."""
    top = F.shiftrightunsigned(key, 64 - MAX_DEPTH)
    return F.floor(top / F.pow(F.lit(2), F.lit(MAX_DEPTH) - depth)).cast("int")


def split_directory(keys: DataFrame, bucket_keys: int) -> DataFrame:
    """One row per directory slot: ``slot`` and the ``depth`` of its bucket.

    ``keys`` has one row per distinct key.  A slot's bucket is the widest
    prefix that holds at most ``bucket_keys`` keys, or the slot itself at the
    greatest depth.
    """
    slots = keys.groupBy(leading_bits(F.col("key"), F.lit(MAX_DEPTH)).alias("slot")).agg(F.count("*").alias("n"))
    levels = slots.select("slot", "n", F.explode(F.sequence(F.lit(0), F.lit(MAX_DEPTH))).alias("depth")).withColumn(
        "prefix", F.floor(F.col("slot") / F.pow(F.lit(2), F.lit(MAX_DEPTH) - F.col("depth")))
    )
    held = levels.groupBy("depth", "prefix").agg(F.sum("n").alias("held"))
    fits = F.when((F.col("held") <= bucket_keys) | (F.col("depth") == MAX_DEPTH), F.col("depth"))
    return levels.join(held, ["depth", "prefix"]).groupBy("slot").agg(F.min(fits).alias("depth"))


def build_index(docs: DataFrame, tables: RunTables, bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """Store and return the index: one entry per different text.

    Columns: depth and bucket (the bucket's bits), key, chain (position under
    the key), text_sha256, keep_id (largest doc_id), group_size.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text")).withColumn("key", F.xxhash64("text"))
    # Grouping by the text itself compares bytes; copies merge before the shuffle.
    entries = (
        texts.groupBy("key", "text")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("key", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    entries = tables.save(entries, "entries")
    directory = split_directory(entries.select("key").distinct(), bucket_keys)
    chains = entries.withColumn("slot", leading_bits(F.col("key"), F.lit(MAX_DEPTH))).join(F.broadcast(directory), "slot")
    chains = chains.selectExpr(
        "depth",
        f"cast(floor(slot / pow(2, {MAX_DEPTH} - depth)) as int) as bucket",
        "key",
        "row_number() over (partition by key order by text_sha256) as chain",
        "text_sha256",
        "keep_id",
        "group_size",
    )
    return tables.save(chains.repartitionByRange("bucket", "key").sortWithinPartitions("bucket", "key", "chain"), "index")


def find_copies(docs: DataFrame, bucket_keys: int = BUCKET_KEYS) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the largest doc_id stays.  Null texts count
    as empty and equal each other.  An empty table gives an empty result;
    other columns of ``docs`` are ignored.
    """
    tables = RunTables(docs.sparkSession)
    index = build_index(docs, tables, bucket_keys)
    text = text_or_empty()
    found = join_groups(
        docs.select("doc_id", F.xxhash64(text).alias("key"), F.sha2(text, 256).alias("text_sha256")),
        index.select("key", "text_sha256", "keep_id", "group_size"),
        ["key", "text_sha256"],
        "group_size",
    )
    return found.select("doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """One document of each group of identical texts, with its columns
    unchanged.

    Rows without an id are left out.  Of rows with the same id and text one
    stays; rows with the same id and different texts are judged one by one.
    """
    keep = find_copies(docs).where("kept").select("doc_id", F.col("text_sha256").alias("_sha256"))
    rows = docs.withColumn("_sha256", F.sha2(text_or_empty(), 256))
    return rows.join(keep, ["doc_id", "_sha256"], "left_semi").dropDuplicates(["doc_id", "_sha256"]).select(docs.columns)


def exact_copies(spark: SparkSession, root: str) -> DataFrame:
    """Group all documents by identical text and name the one that stays."""
    return find_copies(documents(spark, root))
