"""A full load of one dataset into one warehouse, and its table sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddslake.plans import books as book_jobs
from oddslake.plans import markets as market_jobs
from oddslake.plans import trades as trade_jobs
from oddslake.plans.dataset import SNAPSHOT_CLOCK, load, require
from oddslake.plans.warehouse import Warehouse

LOADED_TABLES = [
    ("markets", market_jobs.MARKETS_TABLE),
    ("trades", trade_jobs.TRADES_TABLE),
    ("orderbook_snapshots", book_jobs.SNAPSHOTS_TABLE),
]


def load_all(spark: SparkSession, root: str) -> Warehouse:
    """Seed the market table with the version log, import the market scrape,
    the historical fills and the order-book files into a fresh warehouse."""
    require(spark, root, "market_versions", "markets_raw", "market_meta", "trades_raw", "book_lines")
    wh = Warehouse.fresh(spark)
    market_jobs.seed_markets(wh, load(spark, root, "market_versions"))
    market_jobs.import_market_versions(wh, load(spark, root, "markets_raw"), load(spark, root, "market_meta"), SNAPSHOT_CLOCK)
    trade_jobs.import_trade_rows(wh, *trade_jobs.historical_inputs(spark, root), SNAPSHOT_CLOCK)
    book_jobs.import_book_lines(wh, book_jobs.book_lines(spark, root), book_jobs.token_index(spark, root), F.lit(SNAPSHOT_CLOCK))
    return wh


def table_row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Whole row counts of the three loaded tables, repeats included."""
    return trade_jobs.table_counts(load_all(spark, root), LOADED_TABLES)
