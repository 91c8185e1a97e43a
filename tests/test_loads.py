"""A whole load counts whole tables: seeded versions plus every import."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from oddslake.plans import books, loads, markets, trades
from oddslake.plans.warehouse import Warehouse


def test_table_counts_add_up(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    counts = {r.table_name: r.row_count for r in loads.table_row_counts(spark, root).collect()}
    versions = spark.read.parquet(os.path.join(root, "market_versions.parquet")).count()
    assert counts == {
        "markets": versions + markets.import_markets(spark, root).count(),
        "trades": trades.import_trades(spark, root).count(),
        "orderbook_snapshots": books.import_books(spark, root).count(),
    }


def test_counts_include_rows_already_stored(spark, data_dir):
    """Importing the same scrape twice doubles the trades table's count."""
    from oddslake.plans.dataset import SNAPSHOT_CLOCK

    root = os.path.join(data_dir, "sf0.001")
    wh = Warehouse.fresh(spark)
    for _ in range(2):
        trades.import_trade_rows(wh, *trades.historical_inputs(spark, root), SNAPSHOT_CLOCK)
    counted = trades.table_counts(wh, [("trades", trades.TRADES_TABLE)]).first().row_count
    assert counted == 2 * trades.import_trades(spark, root).count()


def test_a_large_load_is_sorted_by_many_tasks(spark):
    """No task gets much more than a million rows; a file's name has its task."""
    wh = Warehouse.fresh(spark)
    at = F.timestamp_seconds(F.lit(1_735_700_000) + F.col("id") % 100_000)
    fills = spark.range(2_500_000).select(F.concat(F.lit("m"), F.col("id") % 7).alias("condition_id"), at.alias("timestamp"))
    wh.append_facts(fills, "trades", rows=2_500_000)
    task = F.regexp_extract(F.col("_metadata.file_name"), r"^part-(\d+)", 1)
    sizes = [r["count"] for r in wh.read("trades").groupBy(task.alias("task")).count().collect()]
    assert sum(sizes) == 2_500_000 and max(sizes) < 1_300_000
