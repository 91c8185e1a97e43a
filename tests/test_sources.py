"""Text files read by column name.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from oddslake.sources import markets, trades

UTC = dt.timezone.utc
YES, NO = "7" * 77, "8" * 77


def utc(moment):
    return moment.astimezone(UTC)


def test_markets_with_quotes_line_breaks_and_moved_columns(spark, tmp_path):
    path = tmp_path / "markets.csv"
    path.write_text(
        "extra,token2,token1,question,id,condition_id,volume,neg_risk,createdAt,closedTime\n"
        f'x,{NO},{YES},"Will ""A, B"" win?\nYes, or no",7,0xabc,12.5,True,2025-01-02T03:04:05Z,\n'
        f"y,{NO},,plain,eight,0xdef,,,2025-01-02 03:04:05.678,2025-02-01\n"
    )
    first, second = markets.read_markets_csv(spark, str(path)).collect()
    assert (first.id, first.token1, first.token2, first.volume, first.neg_risk) == (7, YES, NO, 12.5, True)
    assert first.question == 'Will "A, B" win?\nYes, or no' and first.closedTime is None
    assert utc(first.createdAt) == dt.datetime(2025, 1, 2, 3, 4, 5, tzinfo=UTC)
    assert (second.id, second.token1, second.volume, second.neg_risk) == (None, None, None, None)
    assert utc(second.createdAt).microsecond == 678000


def test_fills_with_moved_columns_and_unreadable_values(spark, tmp_path):
    path = tmp_path / "trades.csv"
    path.write_text(
        "price,timestamp,market_id,maker,taker,nonusdc_side,maker_direction,taker_direction,usd_amount,token_amount,transactionHash\n"
        '0.25,2025-01-02 03:04:05,200000,0x1,0x2,token1,SELL,BUY,2.5,10,"0xa,b"\n'
        "cheap,not a time,,0x1,0x2, token2,BUY,SELL,1e3,nan,0xc\n"
    )
    first, second = trades.read_trades_csv(spark, str(path)).collect()
    assert first.asDict() | {"timestamp": None} == {
        "market_id": 200000, "nonusdc_side": "token1", "taker_direction": "BUY", "price": 0.25,
        "usd_amount": 2.5, "token_amount": 10.0, "timestamp": None, "transactionHash": "0xa,b",
    }
    assert (second.price, second.timestamp, second.market_id, second.nonusdc_side, second.usd_amount) == (None, None, None, " token2", 1000.0)
