"""Canonicalization of fills: price flip, sign, the three paths, rejects."""

from __future__ import annotations

import random
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from oddslake.functions import trades as tf
from oddslake.functions.text import normalized_side
from oddslake.operators import trades as tr

# Market, token and transaction ids made up for the tests.
COND, YES, NO = "0xCOND", "0xAAAA", "0xBBBB"
TS = datetime(2025, 1, 1, 12, tzinfo=timezone.utc)


def _index(spark):
    return spark.createDataFrame([(COND, YES, NO)], "condition_id string, yes_token string, no_token string")


def _markets(spark):
    return spark.createDataFrame([(1, COND, YES, NO)], "id bigint, condition_id string, token1 string, token2 string")


def _events(spark, rows):
    return spark.createDataFrame(
        [(TS, COND, a, p, s, side, TS, "0xTX") for a, p, s, side in rows],
        "received_at timestamp, condition_id string, asset_id string, price double, size double, "
        "side string, timestamp timestamp, transaction_hash string",
    )


def _fills(spark, rows):
    return spark.createDataFrame(
        [(1, label, side, p, usd, amt, TS, "0xTX") for label, p, amt, usd, side in rows],
        "market_id bigint, nonusdc_side string, taker_direction string, price double, usd_amount double, "
        "token_amount double, timestamp timestamp, transactionHash string",
    )


@pytest.mark.parametrize("price", [0.30, 0.50, 0.99, 0.01])
def test_price_flip(spark, price):
    df = spark.range(1).select(
        tf.canonical_price(F.lit(price), F.lit(True)).alias("yes"),
        tf.canonical_price(F.lit(price), F.lit(False)).alias("no"),
    )
    row = df.first()
    assert row.yes == pytest.approx(price)
    assert row.no == pytest.approx(1.0 - price)


def test_sign_truth_table(spark):
    cases = [(True, "BUY", 1), (True, "SELL", -1), (False, "BUY", -1), (False, "SELL", 1)]
    df = spark.createDataFrame([(y, s) for y, s, _ in cases], "is_yes boolean, side string")
    got = [r[0] for r in df.select(tf.trade_sign(F.col("is_yes"), F.col("side"))).collect()]
    assert got == [c for _, _, c in cases]


def test_side_normalization_accepts_case_and_padding(spark):
    sides = ["buy", "Buy", "  BUY  ", "sell", "SELL", "BUY\t", "\nSell "]
    df = spark.createDataFrame([(s,) for s in sides], "side string")
    got = [r[0] for r in df.select(normalized_side(F.col("side"))).collect()]
    assert got == ["BUY", "BUY", "BUY", "SELL", "SELL", "BUY", "SELL"]


def test_invalid_sides_are_rejected_on_the_live_path(spark):
    events = _events(spark, [(YES, 0.5, 1.0, s) for s in ["", "bid", "LONG", "0", "1", None]])
    labelled = tr.label_live_events(events, _index(spark))
    assert {r.reject_reason for r in labelled.collect()} == {"bad_side"}


def test_live_path_examples(spark):
    events = _events(spark, [(YES, 0.30, 100.0, "BUY"), (NO, 0.30, 100.0, "BUY"), (NO, 0.30, 50.0, "SELL")])
    rows = tr.canonicalize_live_trades(events, _index(spark)).collect()
    yes_buy, no_buy, no_sell = rows
    assert (yes_buy.canonical_price, yes_buy.trade_sign) == (pytest.approx(0.30), 1)
    assert yes_buy.dollar_volume == pytest.approx(30.0)
    assert (no_buy.canonical_price, no_buy.trade_sign) == (pytest.approx(0.70), -1)
    assert no_buy.dollar_volume == pytest.approx(30.0)
    assert (no_sell.canonical_price, no_sell.trade_sign) == (pytest.approx(0.70), 1)


def test_live_unknown_asset_raises_under_raise_policy(spark):
    events = _events(spark, [("0xDEAD", 0.5, 1.0, "BUY")])
    with pytest.raises(Exception, match="unknown_asset"):
        tr.canonicalize_live_trades(events, _index(spark), on_invalid="raise").collect()


def test_historical_path_examples(spark):
    joined = tr.join_trades_markets(
        _fills(spark, [("token1", 0.25, 100.0, 25.0, "BUY"), ("token2", 0.25, 100.0, 25.0, "BUY"),
                       ("token1", 0.25, 100.0, 24.99, "BUY")]),
        _markets(spark),
    )
    a, b, c = tr.canonicalize_historical_trades(joined).collect()
    assert (a.asset_id, a.canonical_price, a.trade_sign) == (YES, pytest.approx(0.25), 1)
    assert (b.asset_id, b.canonical_price, b.trade_sign) == (NO, pytest.approx(0.75), -1)
    assert c.dollar_volume == pytest.approx(24.99)


def test_historical_bad_label_raises(spark):
    joined = tr.join_trades_markets(_fills(spark, [("usdc", 0.5, 2.0, 1.0, "BUY")]), _markets(spark))
    with pytest.raises(Exception, match="bad_token_label"):
        tr.canonicalize_historical_trades(joined, on_invalid="raise").collect()


def test_live_and_historical_paths_agree(spark):
    live = tr.canonicalize_live_trades(_events(spark, [(NO, 0.40, 50.0, "SELL")]), _index(spark)).first()
    joined = tr.join_trades_markets(_fills(spark, [("token2", 0.40, 50.0, 20.0, "SELL")]), _markets(spark))
    hist = tr.canonicalize_historical_trades(joined).first()
    for field in ("asset_id", "is_yes", "trade_sign", "side"):
        assert live[field] == hist[field]
    assert live.canonical_price == pytest.approx(hist.canonical_price)
    assert live.dollar_volume == pytest.approx(hist.dollar_volume)


def test_bulk_equals_per_row_rule_on_random_rows(spark):
    """Seeded differential: the bulk columns equal a per-row Python rule."""
    rng = random.Random(42)
    rows = [(rng.choice(["token1", "token2"]), round(rng.uniform(0.01, 0.99), 4), rng.choice(["BUY", "SELL"]))
            for _ in range(100)]
    fills = _fills(spark, [(label, p, 10.0, 10.0 * p, side) for label, p, side in rows])
    got = tr.canonicalize_bulk_trades(tr.join_trades_markets(fills, _markets(spark))).collect()
    for (label, p, side), r in zip(rows, got):
        is_yes = label == "token1"
        assert r.is_yes == is_yes
        assert r.asset_id == (YES if is_yes else NO)
        assert r.canonical_price == pytest.approx(p if is_yes else 1.0 - p)
        assert r.trade_sign == (1 if is_yes == (side == "BUY") else -1)


def test_no_buy_mirrors_yes_sell(spark):
    df = spark.createDataFrame([(False, 0.3, "BUY"), (True, 0.7, "SELL")], "is_yes boolean, p double, side string")
    a, b = df.select(tf.canonical_price(F.col("p"), F.col("is_yes")).alias("c"),
                     tf.trade_sign(F.col("is_yes"), F.col("side")).alias("s")).collect()
    assert a.c == pytest.approx(b.c) and a.s == b.s


def test_trade_reject_reasons_in_order(spark):
    markets = spark.createDataFrame(
        [(1, COND, YES, NO), (2, None, YES, NO), (3, COND, YES, NO), (3, COND, YES, NO)],
        "id bigint, condition_id string, token1 string, token2 string",
    )
    fills = spark.createDataFrame(
        [
            (9, "token1", "BUY", 0.5, 1.0, 2.0, TS, "h1"),       # unknown market
            (None, "token1", "BUY", 0.5, 1.0, 2.0, TS, "h2"),    # null market id
            (1, " token2", "BUY", 0.5, 1.0, 2.0, TS, "h3"),      # padded label
            (1, "token1", "buy", 0.5, 1.0, 2.0, TS, "h4"),       # lower-case side
            (1, "token1", "BUY", 1.0, 1.0, 2.0, TS, "h5"),       # price of 1
            (1, "token1", "BUY", float("nan"), 1.0, 2.0, TS, "h6"),
            (2, "token1", "BUY", 0.5, 1.0, 2.0, TS, "h7"),       # market without key
            (1, "token2", "SELL", 0.5, None, 2.0, TS, "h8"),     # no dollar amount
            (3, "token1", "BUY", 0.5, 1.0, 2.0, TS, "h9"),       # market listed twice
        ],
        "market_id bigint, nonusdc_side string, taker_direction string, price double, usd_amount double, "
        "token_amount double, timestamp timestamp, transactionHash string",
    )
    got = sorted((r.transactionHash, r.reject_reason) for r in tr.label_trades(fills, markets).collect())
    assert got == [
        ("h1", "unknown_market"), ("h2", "unknown_market"), ("h3", "bad_token_label"), ("h4", "bad_side"),
        ("h5", "bad_price"), ("h6", "bad_price"), ("h7", "null_required"), ("h8", "null_required"),
        ("h9", None), ("h9", None),
    ]
