"""Order-book checks and metrics on hand-worked books."""

from __future__ import annotations

import itertools
import json

import pytest

from oddslake.operators import books as bk

# Market and token ids made up for the tests.
MARKET, YES, NO = "0xM", "111", "222"
TS_MS = 1735732800000


def _line(bids, asks, market=MARKET, asset=YES, ts=TS_MS):
    obj = {"market": market, "asset_id": asset, "timestamp": ts, "hash": "0x1", "tick_size": "0.01"}
    if bids is not None:
        obj["bids"] = [{"price": p, "size": s} for p, s in bids]
    if asks is not None:
        obj["asks"] = [{"price": p, "size": s} for p, s in asks]
    return json.dumps(obj)


def _lines(spark, texts, path="orderbook/a.jsonl.zst"):
    return spark.createDataFrame([(path, i + 1, t) for i, t in enumerate(texts)], "file_path string, line_no bigint, line string")


def _index(spark):
    return spark.createDataFrame([(MARKET, YES, NO)], "condition_id string, yes_token string, no_token string")


def _metrics(spark, bids, asks):
    parsed = bk.parse_book_lines(_lines(spark, [_line(bids, asks)]))
    return bk.with_book_metrics(parsed).first()


def test_unsorted_book(spark):
    r = _metrics(spark, [("0.40", "500"), ("0.49", "100"), ("0.48", "50")], [("0.60", "500"), ("0.51", "100")])
    assert r.book_reason is None
    assert (r.best_bid, r.best_ask) == (pytest.approx(0.49), pytest.approx(0.51))
    assert r.mid_price == pytest.approx(0.50)
    assert r.spread_bps == pytest.approx(400.0)
    assert (r.depth_bid_5pct, r.depth_ask_5pct) == (pytest.approx(73.0), pytest.approx(51.0))
    assert r.imbalance == pytest.approx(73 / 124)
    assert (r.bid_levels, r.ask_levels) == (3, 2)


def test_wide_book_has_no_near_depth(spark):
    r = _metrics(spark, [("0.40", "10")], [("0.60", "10")])
    assert r.spread_bps == pytest.approx(4000.0)
    assert (r.depth_bid_5pct, r.depth_ask_5pct, r.imbalance) == (0.0, 0.0, 0.5)


def test_band_edge_is_inclusive(spark):
    r = _metrics(spark, [("0.57", "100")], [("0.63", "100")])
    assert r.mid_price == pytest.approx(0.60)
    assert r.spread_bps == pytest.approx(1000.0)
    assert (r.depth_bid_5pct, r.depth_ask_5pct) == (pytest.approx(57.0), pytest.approx(63.0))
    assert r.imbalance == pytest.approx(0.475)


def test_zero_sizes_and_repeated_prices_count(spark):
    r = _metrics(spark, [("0.49", "0"), ("0.49", "0")], [("0.51", "10")])
    assert (r.depth_bid_5pct, r.depth_ask_5pct, r.imbalance) == (0.0, pytest.approx(5.1), 0.0)
    assert (r.bid_levels, r.ask_levels) == (2, 1)


@pytest.mark.parametrize(
    "bids,asks,reason",
    [
        ([("0.50", "1")], [("0.50", "1")], "bad_top"),
        ([("0.55", "1")], [("0.50", "1")], "bad_top"),
        ([("0", "1")], [("0.50", "1")], "bad_top"),
        (None, [("0.50", "1")], "empty_side"),
        ([], [("0.50", "1")], "empty_side"),
        ([("0.49", "1"), ("abc", "1")], [("0.51", "1")], "bad_level"),
        ([("0.49", "1")], [("nan", "1")], "bad_level"),
        ([("0.49", "")], [("0.51", "1")], "bad_level"),
        ([("0.4.5", "1")], [("0.51", "1")], "bad_level"),
        ([("1e400", "1")], [("0.51", "1")], "bad_level"),
    ],
)
def test_book_rejects(spark, bids, asks, reason):
    assert _metrics(spark, bids, asks).book_reason == reason


def test_level_order_does_not_matter(spark):
    bids = [("0.40", "500"), ("0.49", "100"), ("0.48", "50")]
    asks = [("0.60", "500"), ("0.51", "100")]
    seen = set()
    for b in itertools.permutations(bids):
        for a in itertools.permutations(asks):
            r = _metrics(spark, list(b), list(a))
            seen.add((r.best_bid, r.best_ask, round(r.depth_bid_5pct, 9), round(r.depth_ask_5pct, 9)))
    assert len(seen) == 1


def test_parse_statuses_and_file_failure(spark):
    good = _line([("0.49", "1")], [("0.51", "1")])
    lines = _lines(spark, [good, "{bad", "null", good], "orderbook/f1.jsonl.zst").unionByName(
        _lines(spark, [good, "[1]"], "orderbook/f2.jsonl.zst")
    ).unionByName(_lines(spark, [good, "{bad"], "orderbook/f3.jsonl.zst"))
    statuses = {(r.file_path, r.line_no): r.status for r in bk.parse_book_lines(lines).collect()}
    assert statuses[("orderbook/f1.jsonl.zst", 2)] == "bad_json"
    assert statuses[("orderbook/f1.jsonl.zst", 3)] == "not_object"
    health = {r.file_path: (r.status, r.line_count, r.first_bad_line) for r in bk.quarantine_bad_files(lines).collect()}
    assert health == {
        "orderbook/f1.jsonl.zst": ("failed", 4, 3),
        "orderbook/f2.jsonl.zst": ("failed", 2, 2),
        "orderbook/f3.jsonl.zst": ("ok", 2, None),
    }
    labelled = bk.discard_failed_files(bk.label_books(lines, _index(spark)))
    reasons = sorted((r.file_path, r.line_no, r.reject_reason) for r in labelled.collect())
    assert reasons == [
        ("orderbook/f1.jsonl.zst", 1, "failed_file"), ("orderbook/f1.jsonl.zst", 2, "failed_file"),
        ("orderbook/f1.jsonl.zst", 3, "failed_file"), ("orderbook/f1.jsonl.zst", 4, "failed_file"),
        ("orderbook/f2.jsonl.zst", 1, "failed_file"), ("orderbook/f2.jsonl.zst", 2, "failed_file"),
        ("orderbook/f3.jsonl.zst", 1, None), ("orderbook/f3.jsonl.zst", 2, "bad_json"),
    ]


def test_check_order_and_timestamps(spark):
    ok_book = ([("0.49", "1")], [("0.51", "1")])
    texts = [
        _line(*ok_book, market=""),                       # missing_field
        _line(*ok_book, ts=None),                         # missing_field
        _line(*ok_book, market="0xOTHER"),                # unknown_market
        _line(None, [("0.5", "1")]),                      # empty_side
        _line(*ok_book, ts="abc"),                        # bad_timestamp
        _line(*ok_book, ts="1.7e12"),                     # bad_timestamp
        _line(*ok_book, ts=1.7e12),                       # bad_timestamp (a fractional number)
        _line(*ok_book, ts="999999999999999999"),         # beyond year 9999
        _line(*ok_book, ts=str(TS_MS)),                   # accepted, text timestamp
        _line(*ok_book, asset="999"),                     # accepted, neither token
        _line([("0.49", "1")], [("0.49", "1")], ts="abc"),  # bad_top before bad_timestamp
    ]
    labelled = bk.label_books(_lines(spark, texts), _index(spark)).orderBy("line_no").collect()
    assert [r.reject_reason for r in labelled] == [
        "missing_field", "missing_field", "unknown_market", "empty_side", "bad_timestamp",
        "bad_timestamp", "bad_timestamp", "bad_timestamp", None, None, "bad_top",
    ]
    accepted = [r for r in labelled if r.reject_reason is None]
    assert accepted[0].is_yes is True and accepted[1].is_yes is False
    assert int(accepted[0].timestamp.timestamp() * 1000) == TS_MS


def test_envelope_validation(spark):
    parsed = bk.parse_book_lines(_lines(spark, [_line([], [], ts="-5"), _line([], [], ts="12a")]))
    rows = bk.validate_book_envelope(parsed).orderBy("line_no").collect()
    assert rows[0].reject_reason is None and rows[0].timestamp is not None
    assert rows[1].reject_reason == "bad_timestamp" and rows[1].timestamp is None


def test_metrics_stay_inside_the_row(spark):
    """No shuffle and no Python evaluation on the book path."""
    # An inline table carries a size estimate, so the index is proven small
    # and joins by broadcast; a side of unknown size would be shuffled.
    index = spark.sql(f"SELECT * FROM VALUES ('{MARKET}', '{YES}', '{NO}') AS t(condition_id, yes_token, no_token)")
    labelled = bk.label_books(_lines(spark, [_line([("0.49", "1")], [("0.51", "1")])]), index)
    plan = labelled._jdf.queryExecution().executedPlan().toString()
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "Exchange hashpartitioning" not in plan


def test_text_after_a_value_is_not_json(spark):
    """Lines made up to end the wrapped text early."""
    book = _line([("0.4", "1")], [("0.6", "1")])
    bad = [book + ', "end"] junk', '42, "end"] junk', book + ", 1]", "42, 1", "1], [2", book + "]", book + " x", ""]
    rows = bk.parse_book_lines(_lines(spark, [*bad, book, "42", "[1, 2]"])).orderBy("line_no").collect()
    assert [r.status for r in rows] == ["bad_json"] * len(bad) + ["ok", "not_object", "not_object"]
    assert bk.quarantine_bad_files(_lines(spark, bad)).first().status == "ok"
