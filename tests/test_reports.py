"""Reports against values worked out by hand, on rows made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from oddslake.operators import markets
from oddslake.schemas import MARKETS_DDL

START = dt.datetime(2025, 1, 1, 10, tzinfo=dt.timezone.utc)


def at(minutes: float) -> dt.datetime:
    return START + dt.timedelta(minutes=minutes)


def trade(minutes, price, size=10.0, side="BUY", tx="0x1", market="m1"):
    return (market, "yes", True, price, price, size, price * size, side, 1 if side == "BUY" else -1, at(minutes), tx, START)


def test_market_history(spark):
    version = lambda volume, minutes: ("m1", ["a", "b"], "q", "c", START, START, volume, False, True, "", at(minutes))
    versions = spark.createDataFrame([version(3.0, 5), version(1.0, 0), version(2.0, 0), version(3.0, 5)], MARKETS_DDL)
    got = markets.market_history(versions).orderBy("valid_from").collect()
    assert [r.volume for r in got] == [2.0, 3.0]
    assert got[0].valid_to == got[1].valid_from and got[1].valid_to is None
