"""Jobs stopped before any one of their writes, then started again, leave the
same rows as one clean run.  All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
import zstandard
from pyspark.sql import functions as F

from oddslake.plans import books, merging
from oddslake.plans.warehouse import Warehouse
from oddslake.schemas import MARKETS_DDL, TRADES_DDL
from oddslake.streaming import trades as trade_stream

UTC = dt.timezone.utc
WRITES = ["overwrite_partitions", "append_rows", "_drop_partitions"]


class Stopped(Exception):
    pass


def stop_before(monkeypatch, number: int) -> list[str]:
    """Make the warehouse's write of this number, and all after it, fail."""
    done: list[str] = []
    for name in WRITES:
        write = getattr(Warehouse, name)

        def guarded(self, *args, _write=write, _name=name, **kwargs):
            if _name == "_drop_partitions" and not args[1]:
                return None  # there is nothing to drop
            if len(done) >= number:
                raise Stopped(f"Stopped before {_name}")
            done.append(_name)
            return _write(self, *args, **kwargs)

        monkeypatch.setattr(Warehouse, name, guarded)
    return done


def after_every_stop(monkeypatch, fresh, job, result):
    """Run ``job`` cleanly, then once per write with a stop before it."""
    wh = fresh()
    with monkeypatch.context() as patch:
        writes = stop_before(patch, 1000)
        job(wh)
    clean = result(wh)
    assert clean
    for number in range(len(writes)):
        wh = fresh()
        with monkeypatch.context() as patch:
            stop_before(patch, number)
            with pytest.raises(Exception, match="Stopped"):
                job(wh)
        job(wh)
        assert result(wh) == clean, f"stopped before write {number}, {writes[number]}"


def rows(df):
    return sorted(map(str, df.collect()))


def index(spark):
    return spark.createDataFrame([("m1", "yes", "no")], "condition_id string, yes_token string, no_token string")


def book(asset: str, millis: int) -> str:
    level = lambda price: [{"price": price, "size": "10"}]
    return json.dumps({"market": "m1", "asset_id": asset, "timestamp": str(millis), "bids": level("0.4"), "asks": level("0.6")})


LINES = [
    ("orderbook/a.jsonl.zst", 1, book("yes", 1735689600000)),
    ("orderbook/a.jsonl.zst", 2, book("yes", 1735689600000)),
    ("orderbook/a.jsonl.zst", 3, "no json"),
    ("orderbook/b.jsonl.zst", 1, book("no", 1738368000000)),
    ("orderbook/c.jsonl.zst", 1, book("no", 1738368000000)),
    ("orderbook/c.jsonl.zst", 2, "42"),
]


def test_book_import(spark, monkeypatch):
    lines = spark.createDataFrame(LINES, "file_path string, line_no bigint, line string")

    def result(wh):
        stored = [wh.read(t).drop("load_id", "ingested_at") for t in (books.SNAPSHOTS_TABLE, books.BOOK_REJECTS_TABLE, books.FILES_DONE_TABLE)]
        assert not [t for t in spark.catalog.listTables(wh.database) if "staging" in t.name]
        return [rows(df) for df in stored]

    job = lambda wh: books.import_book_lines(wh, lines, index(spark), F.current_timestamp(), resume=True)
    after_every_stop(monkeypatch, lambda: Warehouse.fresh(spark), job, result)
    wh = Warehouse.fresh(spark)
    job(wh)
    job(wh)
    assert wh.read(books.SNAPSHOTS_TABLE).count() == 3
    files = {r.file_path[10:11]: (r.rows_written, r.lines_skipped, r.failure is not None) for r in wh.read(books.FILES_DONE_TABLE).collect()}
    assert files == {"a": (2, 1, False), "b": (1, 0, False), "c": (0, 0, True)}


def test_live_trades(spark, monkeypatch, tmp_path):
    at = dt.datetime(2025, 1, 5, tzinfo=UTC)
    events = [(at, "m1", "yes", 0.4, 10.0, "BUY", at, "0x1"), (at, "m1", "no", 0.4, 10.0, "SELL", at, "0x2"), (at, "m1", "yes", None, 1.0, "BUY", at, "0x3")]
    folder = str(tmp_path / "events")
    spark.createDataFrame(events, trade_stream.LIVE_EVENTS).coalesce(1).write.parquet(folder)

    def job(wh):
        stream = trade_stream.event_stream(spark, folder)
        trade_stream.start_live_trades(stream, lambda: index(spark), wh, wh.location + "/_checkpoint").awaitTermination()

    def result(wh):
        assert trade_stream.live_reject_counts(wh).first().event_count == 1
        return rows(wh.read("trades").drop("load_id", "ingested_at"))

    after_every_stop(monkeypatch, lambda: Warehouse.fresh(spark), job, result)


def trade(day: str, number: int):
    at = dt.datetime.fromisoformat(day).replace(tzinfo=UTC)
    return ("m1", "yes", True, 0.4, 0.4, 10.0, 4.0, "BUY", 1, at, f"0x{number}", at)


def test_merged_loads(spark, monkeypatch):
    """A stopped merge shows every trade once, before and after it goes on."""
    days = ["2025-01-05", "2025-01-01", "2025-02-01", "2025-01-05", "2025-03-01", "2025-02-20"]
    once = lambda wh: rows(wh.read("trades").drop("load_id"))

    def fresh():
        wh = Warehouse.fresh(spark)
        for number, day in enumerate(days):
            wh.append_facts(spark.createDataFrame([trade(day, number)] * (1 + number % 2), TRADES_DDL), "trades", f"load-{number}")
        return wh

    def job(wh):
        try:
            merging.merge_loads(wh, "trades", unfinished={"load-3"})
        finally:
            assert once(wh) == before

    before = once(fresh())
    after_every_stop(monkeypatch, fresh, job, once)
    wh = fresh()
    job(wh)
    assert [(month, load.startswith("merged-")) for month, load in wh.parts("trades")] == [(202501, False), (202501, True), (202502, True), (202503, False)]
    wh.append_facts(spark.createDataFrame([trade("2025-02-10", 9)], TRADES_DDL), "trades", "late")
    assert merging.merge_loads(wh, "trades") == 4 and merging.merge_loads(wh, "trades") == 0
    assert wh.months("trades") == [202501, 202502, 202503] and len(wh.parts("trades")) == 3
    assert len(once(wh)) == len(before) + 1
    february = wh.read("trades").filter("yyyymm = 202502")
    assert len(february.inputFiles()) == 1 and [r.timestamp.day for r in february.collect()] == [1, 10, 20, 20]
    assert len(wh.merge_notes("trades")) == 1


def test_book_import_goes_on_with_unfinished_files(spark, monkeypatch):
    """Two files of two lines a group; the second group fails at first."""
    lines = spark.createDataFrame(
        [(f"orderbook/{name}.jsonl.zst", n, book("yes", 1735689600000 + n)) for name in "abcde" for n in (1, 2)],
        "file_path string, line_no bigint, line string",
    )
    job = lambda wh: books.import_books_by_group(wh, lines, index(spark), F.current_timestamp(), lines_per_group=4)
    wh = Warehouse.fresh(spark)
    with monkeypatch.context() as patch:
        stop_before(patch, 5)
        with pytest.raises(Exception, match="Stopped"):
            job(wh)
    done = wh.read(books.FILES_DONE_TABLE)
    assert sorted(r.file_path[10] for r in done.collect()) == ["a", "b"]
    first = wh.loads(books.FILES_DONE_TABLE)
    assert job(wh) == 2 and job(wh) == 0
    assert first < wh.loads(books.FILES_DONE_TABLE) and wh.read(books.SNAPSHOTS_TABLE).count() == 10
    assert books.merge_snapshot_loads(wh) == 3 and wh.read(books.SNAPSHOTS_TABLE).count() == 10


def test_market_swap_keeps_a_table(spark):
    from oddslake.plans import markets

    wh = Warehouse.fresh(spark)
    at = dt.datetime(2025, 1, 1, tzinfo=UTC)
    version = lambda market, volume, day: (market, ["a", "b"], "q", "c", at, at, volume, False, True, "", at + dt.timedelta(days=day))
    markets.seed_markets(wh, spark.createDataFrame([version("m1", 1.0, 0), version("m1", 2.0, 1), version("m2", 3.0, 0)], MARKETS_DDL))
    with pytest.raises(RuntimeError):
        wh.replace_rows(wh.read("markets"), "markets", expected_rows=99)
    assert wh.read("markets").count() == 3
    markets.compact(wh)
    assert sorted((r.condition_id, r.volume) for r in wh.read("markets").collect()) == [("m1", 2.0), ("m2", 3.0)]
    markets.seed_markets(wh, spark.createDataFrame([version("m3", 1.0, 0)], MARKETS_DDL))
    assert wh.read("markets").count() == 3
