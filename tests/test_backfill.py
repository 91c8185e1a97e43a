"""Gap backfill against a brute-force version on rows built here."""

from __future__ import annotations

import datetime as dt
import random

from oddslake.operators import backfill as bf

UTC = dt.timezone.utc
SCHEMA = "condition_id string, timestamp timestamp, transaction_hash string"


def _brute(live, historical):
    covered = {r[1].replace(minute=0, second=0, microsecond=0) for r in live if r[1] is not None}
    live_tx = {r[2] for r in live if r[2] is not None}
    out = []
    for r in historical:
        if r[1] is None:
            continue  # a null time falls in no bucket
        bucket = r[1].replace(minute=0, second=0, microsecond=0)
        if bucket in covered or r[2] in live_tx:
            continue  # a fill with no hash is never found in the live table
        out.append(_key(r))
    return sorted(out)


def _key(r):
    ts = r[1] if r[1].tzinfo else r[1].replace(tzinfo=UTC)
    return (r[0], ts.timestamp(), r[2] or "")


def _rows(rng, n, hashes):
    base = dt.datetime(2025, 6, 1, tzinfo=UTC)
    return [
        (f"m{rng.randrange(3)}", base + dt.timedelta(minutes=rng.randrange(0, 60 * 48)), rng.choice(hashes))
        for _ in range(n)
    ]


def test_matches_brute_force(spark):
    rng = random.Random(7)
    hashes = [f"0x{i:04x}" for i in range(40)]  # transaction hashes made up for the test
    live = _rows(rng, 30, hashes)
    historical = _rows(rng, 400, hashes)
    # Odd rows: a repeated fill, a fill on an hour edge, a null hash.
    edge = live[0][1].replace(minute=0, second=0, microsecond=0)
    historical += [historical[0], ("m0", edge, "0xedge"), ("m1", edge - dt.timedelta(microseconds=1), "0xedge2"),
                   ("m2", edge + dt.timedelta(hours=30), None)]
    got = bf.gap_fills(spark.createDataFrame(live, SCHEMA), spark.createDataFrame(historical, SCHEMA)).collect()
    want = _brute(live, historical)
    assert sorted(_key(r) for r in got) == want


def test_whole_feed_gap(spark):
    """With no live trade at all, every historical fill is a gap fill."""
    rng = random.Random(3)
    historical = _rows(rng, 50, [f"0x{i}" for i in range(50)])
    got = bf.gap_fills(spark.createDataFrame([], SCHEMA), spark.createDataFrame(historical, SCHEMA)).count()
    assert got == len(historical)
