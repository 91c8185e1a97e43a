"""Book lines at the edges: depth, line endings, padded numbers, trailing text."""

import json

import pytest
from pyspark.sql import functions as F

from oddslake.functions.books import texts_decimal
from oddslake.functions.time import epoch_millis_text
from oddslake.operators import books as bk


def test_deep_books_are_read(spark):
    side = lambda first, step: [{"price": f"{first + step * i:.6f}", "size": "1.5"} for i in range(50_000)]
    line = json.dumps({"market": "m", "asset_id": "a", "timestamp": "1", "bids": side(0.4, -1e-6), "asks": side(0.5, 1e-6)})
    lines = spark.createDataFrame([("f", 1, line)], "file_path string, line_no long, line string")
    row = bk.with_book_metrics(bk.parse_book_lines(lines)).select("book_reason", "best_bid", "best_ask", "bid_levels").first()
    assert tuple(row) == (None, 0.4, 0.5, 50_000)


@pytest.mark.parametrize(
    "texts, good",
    [(["1", ".5", "-2.", "1e5"], True), (["1\n"], False), (["1", ""], False), ([None], False), (["1\u00012"], False), (["\u0003"], False), (["1.2.3"], False), ([], True)],
)
def test_decimal_texts(spark, texts, good):
    df = spark.createDataFrame([(texts,)], "t array<string>")
    assert df.select(texts_decimal(F.col("t"))).first()[0] is good


def test_timestamps_are_whole_integers(spark):
    texts = ["0000000001735732800000", "1735732800000\n", "9" * 30, "-1", "+1", "1.0"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    read = [r[0] for r in df.orderBy("i").select(F.unix_millis(epoch_millis_text(F.col("t")))).collect()]
    assert read == [1735732800000, None, None, -1, None, None]


def test_a_line_is_one_json_value(spark):
    cases = {"42 foo": "bad_json", '{"a": 1} xyz': "bad_json", "1, 2": "bad_json", "1] x": "bad_json", '1, "end"': "bad_json", "42": "not_object", "null": "not_object", "[1]": "not_object", '{"market": "x", "market": "y"}': "ok"}
    rows = [(f"f{i}", i, line) for i, line in enumerate(cases)]
    from oddslake.session import prepare

    prepare(spark)
    lines = spark.createDataFrame(rows, "file_path string, line_no long, line string")
    parsed = {r["line_no"]: r for r in bk.parse_book_lines(lines).collect()}
    assert [parsed[i]["status"] for i in range(len(rows))] == list(cases.values()) and parsed[8]["market"] == "y"
    failed = {r["file_path"] for r in bk.quarantine_bad_files(lines).where("status = 'failed'").collect()}
    assert failed == {"f5", "f6", "f7"}
