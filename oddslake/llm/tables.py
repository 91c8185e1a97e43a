"""Reading the document table and storing intermediate tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oddslake.session import prepare, shared_dir

# Words, as a regular expression for Spark's SQL functions.
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, root: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


class RunTables:
    """Tables of one run, below a new folder in the cluster's shared folder.

    A stored table cuts the lineage: when an executor is lost, later stages
    read the table again instead of computing it again.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = f"{shared_dir(spark)}/run-{uuid.uuid4().hex}"
        self.saved: set[str] = set()

    def save(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.folder}/{name}"
        df.write.parquet(path)
        self.saved.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables that this run has saved and that no later step reads."""
        for name in self.saved.intersection(names):
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)
            self.saved.remove(name)

    @contextmanager
    def short_shuffles(self) -> Iterator[None]:
        """Within the block, Spark deletes the shuffle files of each query when
        it ends.  For steps that save what they return."""
        conf, key = self.spark.conf, "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
        before = conf.get(key)
        conf.set(key, "true")
        try:
            yield
        finally:
            conf.set(key, before)


def join_groups(rows: DataFrame, groups: DataFrame, on: list[str], size: str, heavy_share: float = 0.001, copies: int = 64) -> DataFrame:
    """Attach each row's group record; a group with a large share of all rows
    is spread over ``copies`` tasks.

    ``groups`` has one record per key and the number of its rows in column
    ``size``.  At most ``1 / heavy_share`` groups can each hold that share of
    the rows, so the list of heavy keys is small enough to broadcast.  Rows
    are spread by their ``doc_id``.  Keys must not be null.
    """
    total = groups.agg(F.sum(size)).first()[0] or 0
    heavy = F.col(size) > heavy_share * total
    keys = groups.where(heavy).select(*on, F.lit(copies).alias("_copies"))
    spread = rows.join(F.broadcast(keys), on, "left").withColumn(
        "_part", F.when(F.col("_copies").isNull(), 0).otherwise(F.pmod(F.xxhash64("doc_id"), F.lit(copies)).cast("int"))
    )
    parts = F.explode(F.when(heavy, F.sequence(F.lit(0), F.lit(copies - 1))).otherwise(F.array(F.lit(0))))
    return spread.join(groups.withColumn("_part", parts), [*on, "_part"]).drop("_part", "_copies")


def numbered_rows(stored: DataFrame, name: str) -> DataFrame:
    """The rows of a stored table with their place in it, from 0, as column
    ``name``.

    Spark writes sorted rows to numbered files but reads the files in any
    order, so the place comes from the file's number and the row's in it.
    """
    rows = stored.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    files = rows.groupBy("_file").agg(F.count("*").alias("_rows"))
    # One row per file, so a single task can add them up.
    order = Window.orderBy(F.regexp_extract("_file", r"^part-(\d+)", 1).try_cast("long"), "_file")
    starts = files.select("_file", (F.sum("_rows").over(order) - F.col("_rows")).alias("_start"))
    return rows.join(F.broadcast(starts), "_file").withColumn(name, F.col("_start") + F.col("_row")).drop("_file", "_row", "_start")


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))
