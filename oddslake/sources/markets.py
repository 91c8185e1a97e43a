"""Market metadata scrape and the external category table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddslake.schemas import struct
from oddslake.sources.tables import read_csv_text, select_typed

# Columns of the market scrape the jobs use; token ids stay exact text.
MARKETS_RAW = struct(
    "id bigint, condition_id string, token1 string, token2 string, question string, "
    "createdAt timestamp, closedTime timestamp, volume double, neg_risk boolean"
)

MARKET_META = struct("market_id bigint, category string")


def scan_markets(df: DataFrame) -> DataFrame:
    """Bind a market scrape by column name with the fixed types."""
    return select_typed(df, MARKETS_RAW)


def read_markets_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the market scrape CSV; questions may hold quotes and line breaks."""
    return scan_markets(read_csv_text(spark, path, multiline=True))


def scan_market_meta(df: DataFrame) -> DataFrame:
    """Market ids and categories of the category table, unchanged."""
    return select_typed(df, MARKET_META)
