"""From raw documents to token sequences in training order.

The stages run in the order of ``STAGES``.  Each works on all documents that
the one before it kept, and its result is stored before the next one starts.
All but the last return the columns of the document table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddslake.llm import byte_pairs, exact_dedup, line_quality, near_dedup, source_mix
from oddslake.llm.tables import RunTables, documents, numbered_rows


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop short, repetitive and depleted documents."""
    return line_quality.drop_rejected(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of identical texts."""
    return exact_dedup.drop_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar texts."""
    return near_dedup.drop_similar(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents to meet the sources' target weights, and
    put them in training order."""
    return source_mix.training_order(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, the digest of the decoded text, and the
    document's position in training order, from 0."""
    encoded = byte_pairs.encode_documents(numbered_rows(docs, "position"), carried=("position",))
    return encoded.select("doc_id", "ids", F.size("ids").alias("n_tokens"), F.sha2("decoded", 256).alias("decoded_sha256"), "position")


STAGES = [
    ("quality rules", quality_rules),
    ("exact dedup", exact_copies),
    ("near dedup", near_copies),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the document table below ``sf_dir``."""
    tables = RunTables(spark)
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = tables.save(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
