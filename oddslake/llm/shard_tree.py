"""Spreading documents over shards with a hierarchical weighted hash tree.

The shards are the leaves of a tree of regions and racks; a region or rack
weighs as much as its shards together.  A document descends the tree: at each
level every child draws a number from the document's id and the child's name,
divided by the child's weight, and the smallest draw wins.  A child is chosen
in proportion to its weight, and nothing has to be stored.

A change of weights moves documents only between the changed subtree and its
siblings: where no weight changes, every draw stays as it was.  A shard added
in a region of its own therefore takes documents from all others in proportion
to their weights, and none moves between the old ones.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oddslake.llm.tables import RunTables, documents, numbered_rows, text_or_empty

# Weights of shards, by region and rack.  Shards are numbered in this order.
Tree = Sequence[Sequence[Sequence[float]]]

# Two regions of two racks with four equal shards each.
EVEN_TREE: Tree = (((1.0,) * 4,) * 2,) * 2


def with_new_region(tree: Tree, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a region of its own."""
    return (*tree, ((weight,),))


def _nodes(tree: Tree) -> Column:
    """The tree as nested arrays of (name, weight, below); a shard's ``below``
    is its number.  Subtrees without weight are left out."""
    regions, shard = [], 0
    for r, region in enumerate(tree):
        racks = []
        for k, rack in enumerate(region):
            leaves = []
            for place, weight in enumerate(rack):
                if weight > 0:
                    leaves.append((f"{r}/{k}/{place}", weight, F.lit(shard)))
                shard += 1
            racks.append((f"{r}/{k}", sum(rack), leaves))
        regions.append((str(r), sum(map(sum, region)), racks))

    def column(nodes: list) -> Column:
        return F.array(
            *[
                F.struct(F.lit(name).alias("name"), F.lit(float(weight)).alias("weight"), (column(below) if isinstance(below, list) else below).alias("below"))
                for name, weight, below in nodes
                if weight > 0
            ]
        )

    return column(regions)


def _winner(key: Column, nodes: Column) -> Column:
    """What lies below the node with the smallest draw.

    The negative logarithm of an even draw, over the weight, is an exponential
    waiting time; the first to arrive is a node picked by weight.
    """

    def draw(node: Column) -> Column:
        even = (F.shiftrightunsigned(F.xxhash64(key, node["name"]), 11) + 0.5) / 2.0**53
        return F.struct((-F.ln(even) / node["weight"]).alias("draw"), node["name"].alias("name"), node["below"].alias("below"))

    return F.array_min(F.transform(nodes, draw))["below"]


def shard_of(key: Column, tree: Tree = EVEN_TREE) -> Column:
    """The shard number of a key.  At least one shard must have a weight."""
    return _winner(key, _winner(key, _winner(key, _nodes(tree))))


def document_key() -> Column:
    """A document's id; rows without one go by their text."""
    return F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text"))


def place(docs: DataFrame, tree: Tree = EVEN_TREE, carried: Sequence[Column] = ()) -> DataFrame:
    """One row per document: doc_id, shard, slot, and the ``carried`` columns.

    The slots of a shard are its documents' places in a fixed random order,
    from 0 without gaps.  Rows that stand in the table several times share a
    shard and get a slot each.  Null texts are placed like others; an empty
    table gives no rows.  Other columns of ``docs`` are ignored.
    """
    key = document_key()
    rows = docs.select("doc_id", shard_of(key, tree).alias("shard"), F.xxhash64(key, F.lit("slot")).alias("turn"), *carried)
    # The place in the sorted table counts all shards before, too.
    stored = RunTables(docs.sparkSession).save(rows.orderBy("shard", "turn", *rows.columns[3:]), "placed")
    sizes = stored.groupBy("shard").agg(F.count("*").alias("rows"))
    # One row per shard, so a single task can add them up.
    starts = sizes.select("shard", (F.sum("rows").over(Window.orderBy("shard")) - F.col("rows")).alias("start"))
    numbered = numbered_rows(stored, "place").join(F.broadcast(starts), "shard")
    return numbered.select("doc_id", "shard", (F.col("place") - F.col("start")).alias("slot"), *rows.columns[3:])


def write_shards(docs: DataFrame, folder: str, tree: Tree = EVEN_TREE) -> None:
    """Write the documents, in the order of their slots, to one subfolder
    ``_shard=<number>`` per shard.  ``folder`` must not exist."""
    key = document_key()
    rows = docs.withColumns({"_shard": shard_of(key, tree), "_turn": F.xxhash64(key, F.lit("slot"))})
    ordered = rows.repartitionByRange("_shard", "_turn").sortWithinPartitions("_shard", "_turn")
    ordered.drop("_turn").write.partitionBy("_shard").parquet(folder)


def sharded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place all documents, and say where each would go with one more shard."""
    text = text_or_empty()
    carried = [
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        shard_of(document_key(), with_new_region(EVEN_TREE)).alias("grown_shard"),
    ]
    placed = place(documents(spark, root), carried=carried)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
