"""Gap backfill: historical fills for the periods the live feed missed.

The live feed is taken to be up during a time bucket (an hour by default)
when it delivered at least one trade in it, in any market; a feed outage
silences every market at once.  Every other bucket, including all time
before the feed's first trade, is a gap.  A historical trade fills a gap
when its bucket is a gap and its transaction is not already in the live
table, so a fill on a bucket edge is never stored twice.

Plan shape: the covered buckets are one row per bucket (a few thousand a
year, bounded by the time span, not by the trade count) and are broadcast
behind a size check; the historical side is never shuffled for them.  The
live transaction hashes are de-duplicated map-side before the anti-join,
so a hash repeated by many fills reaches the join once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddslake.functions.joins import small_side

BUCKETS = ("minute", "hour", "day")


def live_coverage(live: DataFrame, bucket: str = "hour") -> DataFrame:
    """Distinct buckets, ``bucket_start``, in which the live feed delivered a trade."""
    if bucket not in BUCKETS:
        raise ValueError(f"bucket must be one of {BUCKETS}, not {bucket!r}")
    return live.select(F.date_trunc(bucket, F.col("timestamp")).alias("bucket_start")).distinct()


def gap_fills(live: DataFrame, historical: DataFrame, bucket: str = "hour", covered: DataFrame | None = None) -> DataFrame:
    """Historical trades inside buckets the live feed missed and whose
    transaction the live table does not already hold, in the historical
    frame's own columns.

    ``covered`` may pass :func:`live_coverage` already stored, so that its
    size is known before the join is planned.
    """
    covered = small_side(live_coverage(live, bucket) if covered is None else covered)
    in_gap = historical.join(
        covered, F.date_trunc(bucket, historical["timestamp"]) == covered["bucket_start"], "left_anti"
    )
    live_tx = live.select(F.col("transaction_hash").alias("_live_tx")).distinct()
    return in_gap.join(live_tx, in_gap["transaction_hash"] == live_tx["_live_tx"], "left_anti")
