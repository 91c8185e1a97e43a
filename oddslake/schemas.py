"""Stored table schemas and the conformer that forces rows into them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType, BooleanType, ByteType, DataType, DoubleType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampType,
)

_TYPES: dict[str, DataType] = {
    "string": StringType(),
    "boolean": BooleanType(),
    "double": DoubleType(),
    "tinyint": ByteType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "timestamp": TimestampType(),
    "array<string>": ArrayType(StringType()),
}


def struct(ddl: str) -> StructType:
    """A flat schema from ``name type, ...`` text of the simple types above."""
    fields = []
    for part in ddl.split(", "):
        name, kind = part.strip().split(" ", 1)
        fields.append(StructField(name, _TYPES[kind.strip()], True))
    return StructType(fields)

TRADES_DDL = (
    "condition_id string, asset_id string, is_yes boolean, price double, "
    "canonical_price double, size double, dollar_volume double, side string, "
    "trade_sign tinyint, timestamp timestamp, transaction_hash string, "
    "ingested_at timestamp"
)

SNAPSHOTS_DDL = (
    "condition_id string, asset_id string, is_yes boolean, best_bid double, "
    "best_ask double, mid_price double, spread_bps double, depth_bid_5pct double, "
    "depth_ask_5pct double, imbalance double, bid_levels bigint, ask_levels bigint, "
    "timestamp timestamp, ingested_at timestamp"
)

MARKETS_DDL = (
    "condition_id string, asset_ids array<string>, question string, category string, "
    "resolution_time timestamp, created_at timestamp, volume double, neg_risk boolean, "
    "active boolean, end_date_iso string, updated_at timestamp"
)

MARKETS_LATEST_DDL = MARKETS_DDL.replace("updated_at timestamp", "last_updated_at timestamp")

TRADES = struct(TRADES_DDL)
SNAPSHOTS = struct(SNAPSHOTS_DDL)
MARKETS = struct(MARKETS_DDL)
MARKETS_LATEST = struct(MARKETS_LATEST_DDL)

TRADE_COLUMNS = TRADES.fieldNames()
SNAPSHOT_COLUMNS = SNAPSHOTS.fieldNames()
MARKET_COLUMNS = MARKETS.fieldNames()
MARKET_VALUE_COLUMNS = MARKET_COLUMNS[1:-1]

SIDES = ("BUY", "SELL")


def cast_to(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns by name, in its order and types."""
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def no_nulls(columns: list[str]) -> Column:
    cond = F.lit(True)
    for name in columns:
        cond = cond & F.col(name).isNotNull()
    return cond


def conform_trades(df: DataFrame, now) -> DataFrame:
    """Force rows into the stored trades schema.

    Columns come out in stored order and types, ``timestamp`` truncated to
    milliseconds, ``ingested_at`` defaulted to ``now`` where the input has
    none.  Rows whose side is not exactly BUY or SELL, or that hold a null in
    any stored column, are removed; every other value is left alone.
    """
    if "ingested_at" not in df.columns:
        df = df.withColumn("ingested_at", F.lit(now).cast("timestamp"))
    else:
        df = df.withColumn("ingested_at", F.coalesce(F.col("ingested_at"), F.lit(now).cast("timestamp")))
    df = df.withColumn("timestamp", F.date_trunc("millisecond", F.col("timestamp")))
    out = cast_to(df, TRADES)
    return out.filter(F.col("side").isin(*SIDES) & no_nulls(TRADE_COLUMNS))
