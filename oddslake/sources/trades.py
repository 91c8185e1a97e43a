"""Historical fills scrape and the live fill feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from oddslake.schemas import struct
from oddslake.sources.tables import read_csv_text, select_typed

# Columns of the fills scrape the jobs use.
TRADES_RAW = struct(
    "market_id bigint, nonusdc_side string, taker_direction string, price double, "
    "usd_amount double, token_amount double, timestamp timestamp, transactionHash string"
)

WALLETS = struct("maker string, taker string")

LIVE_EVENTS = struct(
    "received_at timestamp, condition_id string, asset_id string, price double, "
    "size double, side string, timestamp timestamp, transaction_hash string"
)


def scan_trades(df: DataFrame) -> DataFrame:
    """Bind a fills scrape by column name with the fixed types."""
    return select_typed(df, TRADES_RAW)


def scan_trades_with_wallets(df: DataFrame) -> DataFrame:
    """The scrape's fills with the addresses of both sides."""
    return select_typed(df, StructType(TRADES_RAW.fields + WALLETS.fields))


def read_trades_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the fills CSV.  Fields hold no line breaks, so files split."""
    return scan_trades(read_csv_text(spark, path, multiline=False))


def scan_live_events(df: DataFrame) -> DataFrame:
    return select_typed(df, LIVE_EVENTS)
