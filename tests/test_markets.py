"""Latest market versions, compaction and the token index."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F

from oddslake.operators import markets as mk
from oddslake.schemas import MARKETS_DDL

T1 = datetime(2025, 1, 1, tzinfo=timezone.utc)
T2 = datetime(2025, 2, 1, tzinfo=timezone.utc)


def _versions(spark, rows):
    return spark.createDataFrame(rows, MARKETS_DDL)


def _v(cid, tokens, volume, updated, category="c", active=True, question="q"):
    return (cid, tokens, question, category, None, T1, volume, False, active, "", updated)


def test_latest_takes_greatest_updated_at_and_whole_row(spark):
    rows = [_v("m", ["a", "b"], 1.0, T1, "old"), _v("m", ["a", "b"], 2.0, T2, "new", active=False)]
    out = mk.markets_latest(_versions(spark, rows)).collect()
    assert len(out) == 1
    assert (out[0].category, out[0].volume, out[0].active, out[0].last_updated_at.replace(tzinfo=timezone.utc)) == ("new", 2.0, False, T2)


def test_ties_resolve_the_same_under_any_partitioning(spark):
    rows = [_v("m", ["a", "b"], 5.0, T2), _v("m", ["a", "b"], 7.0, T2), _v("m", ["a"], 9.0, T2),
            _v("m", ["a", "b"], 7.0, T2, category=None), _v("m", ["a", "b"], 7.0, T2)]
    df = _versions(spark, rows)
    results = set()
    for n in (1, 2, 5):
        for seed in range(3):
            shuffled = df.repartition(n).orderBy(F.rand(seed))
            results.add(repr(tuple(mk.latest_versions(shuffled).first())))
    assert len(results) == 1
    winner = mk.latest_versions(df).first()
    assert winner.asset_ids == ["a", "b"] and winner.category == "c" and winner.volume == 7.0


def test_compaction_leaves_latest_unchanged(spark):
    rows = [_v(f"m{i % 3}", ["a", "b"], float(i), T1 if i % 2 else T2) for i in range(12)]
    df = _versions(spark, rows)
    once = sorted(map(tuple, mk.markets_latest(df).collect()))
    twice = sorted(map(tuple, mk.markets_latest(mk.latest_versions(df)).collect()))
    assert once == twice


def test_token_index_drops_markets_whose_latest_has_one_token(spark):
    rows = [_v("m1", ["y", "n"], 1.0, T1), _v("m1", ["y"], 1.0, T2), _v("m2", ["y2", "n2", "x"], 1.0, T1)]
    got = sorted(map(tuple, mk.market_token_index(_versions(spark, rows)).collect()))
    assert got == [("m2", "y2", "n2")]


def test_import_shape_and_category_default(spark):
    raw = spark.createDataFrame(
        [(1, "c1", "t1", "t2", ' "quoted", line\nbreak ', None, None, None, None),
         (2, "c2", "t3", "t4", "q", T1, T2, 3.0, True),
         (2, "c2", "t3", "t4", "q", T1, T2, 3.0, True),
         (3, None, "t5", "t6", "q", T1, T2, 1.0, False)],
        "id bigint, condition_id string, token1 string, token2 string, question string, createdAt timestamp, "
        "closedTime timestamp, volume double, neg_risk boolean",
    )
    meta = spark.createDataFrame([(2, "Politics"), (2, None)], "market_id bigint, category string")
    out = sorted(mk.market_versions_from_scrape(raw, meta, T2).collect(), key=lambda r: (r.condition_id, str(r.category)))
    assert [r.condition_id for r in out] == ["c1", "c2", "c2", "c2", "c2"]
    first = out[0]
    assert first.asset_ids == ["t1", "t2"] and first.category == "unknown" and first.volume == 0.0
    assert first.neg_risk is False and first.active is False and first.end_date_iso == ""
    assert first.question == ' "quoted", line\nbreak '
    assert sorted(r.category for r in out[1:]) == ["Politics", "Politics", "unknown", "unknown"]


def test_merge_is_idempotent(spark):
    rows = [_v("m", ["a", "b"], 1.0, T1), _v("k", ["c", "d"], 2.0, T2)]
    latest = mk.markets_latest(_versions(spark, rows[:1]))
    merged = mk.merge_latest(latest, _versions(spark, rows))
    again = mk.merge_latest(merged, _versions(spark, rows))
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, again.collect()))
