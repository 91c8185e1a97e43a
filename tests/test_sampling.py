"""Sampling of snapshots and stored columns, worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from oddslake.operators import sampling
from oddslake.operators import trades as tr
from oddslake.schemas import SNAPSHOTS_DDL, TRADE_COLUMNS, conform_trades

UTC = dt.timezone.utc


def at(second: float) -> dt.datetime:
    return dt.datetime(2025, 1, 1, tzinfo=UTC) + dt.timedelta(seconds=second)


def test_last_snapshot_of_each_window(spark):
    def snap(second, bid, asset="yes", yes=True, ask=0.9):
        return ("m", asset, yes, bid, ask, 0.5, 1.0, 1.0, 1.0, 0.5, 1, 1, at(second), at(99))

    rows = [
        snap(0, 0.1), snap(29.999, 0.2), snap(10, 0.3),  # one window, out of order
        snap(30, 0.4),                                   # a window includes its start
        snap(61, 0.09), snap(61, 0.1), snap(61, 0.1, ask=0.8),  # a tie goes to the greatest row
        snap(5, 0.7, "no", False), snap(5, 0.7, "No", False),   # ids compare exactly
    ]
    table = spark.createDataFrame(rows, SNAPSHOTS_DDL).repartition(3)
    found = sampling.sample_book_snapshots(table, "30 seconds")
    start = (F.unix_seconds("window_start") - int(at(0).timestamp())).alias("s")
    got = {(r.s, r.asset_id, r.best_bid, r.best_ask) for r in found.select(start, "*").collect()}
    assert got == {(0, "yes", 0.2, 0.9), (30, "yes", 0.4, 0.9), (60, "yes", 0.1, 0.9), (0, "no", 0.7, 0.9), (0, "No", 0.7, 0.9)}
    assert "ingested_at" not in found.columns and found.filter("unix_seconds(window_end) - unix_seconds(window_start) != 30").count() == 0


def test_stored_columns(spark):
    columns = "side string, price double, condition_id string, asset_id string, is_yes boolean, canonical_price double, size double, dollar_volume double, trade_sign int, timestamp timestamp, transaction_hash string, extra int"
    good = ("BUY", 0.4, "m", "a", True, 0.4, 2.0, 0.8, 1, at(0.123456), "0x1", 5)
    rows = [good, ("buy", *good[1:]), (None, *good[1:]), (*good[:6], None, *good[7:])]
    stored = conform_trades(spark.createDataFrame(rows, columns), at(60))
    (row,) = stored.collect()
    assert stored.columns == TRADE_COLUMNS and stored.schema["trade_sign"].dataType.simpleString() == "tinyint"
    assert row.timestamp.microsecond == 123000 and row.ingested_at.astimezone(UTC) == at(60)


def test_valid_fills_and_their_shape(spark):
    columns = "market_id bigint, nonusdc_side string, taker_direction string, price double, usd_amount double, token_amount double, timestamp timestamp, transactionHash string, condition_id string, token1 string, token2 string"
    good = (1, "token1", "BUY", 0.4, 4.0, 10.0, at(0), "0x1", "m", "y", "n")
    replaced = lambda i, value: (*good[:i], value, *good[i + 1 :])
    bad = [replaced(1, v) for v in ("Token1", " token1", "", None)] + [replaced(2, v) for v in ("buy", "BUY ", "LONG", None)]
    bad += [replaced(3, v) for v in (0.0, 1.0, -0.1, float("nan"), None)]
    kept = tr.filter_valid_trades(spark.createDataFrame([good, replaced(1, "token2"), replaced(2, "SELL"), replaced(0, None), *bad], columns))
    assert kept.count() == 4
    shaped = tr.shape_trades(kept.filter("market_id is not null and nonusdc_side = 'token2'")).first().asDict()
    assert {v for v in shaped.values() if isinstance(v, str)} >= {"m", "BUY", "0x1"} and {0.4, 4.0, 10.0} <= set(shaped.values())
