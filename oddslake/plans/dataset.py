"""A dataset root: one Parquet table per raw input, named ``<table>.parquet``.

Raw inputs are the market scrape (``markets_raw``), the category table
(``market_meta``), the market version log (``market_versions``), the fills
scrape (``trades_raw``), order-book lines (``book_lines``), compressed
order-book files (``book_files``), live fill events (``live_trade_events``,
and ``outage_feed_events`` from a feed with outages) and wanted book instants
(``market_epochs``).
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from oddslake.session import prepare

# Fixed clock and retention instant of a reproducible load of one dataset
# snapshot: the first instant after the snapshot's data ends.
SNAPSHOT_CLOCK = datetime(2025, 7, 1, tzinfo=timezone.utc)

BOOK_ROOT = "orderbook/"
BOOK_ARCHIVE = "book_archive/"


def path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def stream_path(root: str, table: str) -> str:
    """The table for a file stream, which takes a single file only by a
    pattern; this one matches the table's own path, file or folder."""
    return f"{path(root, table)[:-1]}[t]"


def load(spark: SparkSession, root: str, table: str) -> DataFrame:
    prepare(spark)
    return spark.read.parquet(path(root, table))


def require(spark: SparkSession, root: str, *tables: str) -> None:
    """Fail before loading anything when an input table is missing."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    missing = []
    for t in tables:
        p = jvm.org.apache.hadoop.fs.Path(path(root, t))
        if not p.getFileSystem(conf).exists(p):
            missing.append(t)
    if missing:
        raise FileNotFoundError(f"missing input tables under {root}: {', '.join(missing)}")
