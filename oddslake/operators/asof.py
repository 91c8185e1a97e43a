"""As-of join: for each wanted instant, the latest row at or before it.

Spark has no as-of join, so it is composed from bounded windows.  Instants
and rows of one key are cut into time buckets:

1. within a bucket, a running maximum over rows and instants ordered by time
   (rows first on ties) gives the best match inside the bucket;
2. across buckets, the per-bucket last rows (one partial aggregation) carry a
   running maximum over bucket order, giving the best match in any earlier
   bucket.

A window partition therefore holds one key's rows of one bucket, or one row
per bucket of one key, never a whole hot key; the match may be arbitrarily
old.  Ties on time resolve to the row with the greatest values, in their order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from oddslake.functions.joins import small_side

KEYS = ["condition_id", "asset_id"]

SNAPSHOT_VALUES = [
    "best_bid", "best_ask", "mid_price", "spread_bps", "depth_bid_5pct",
    "depth_ask_5pct", "imbalance", "bid_levels", "ask_levels",
]


def _bucket(ts, seconds: int):
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("bigint")


def asof_join(
    wanted: DataFrame, rows: DataFrame, keys: list[str], at: str, row_time: str, values: list[str], bucket_seconds: int = 3600
) -> DataFrame:
    """The distinct ``keys`` and instants ``at`` of ``wanted``, each with a
    struct ``match`` of the latest row's ``row_time`` and ``values``.

    ``match`` is null when no row is at or before the instant.
    """
    # Rows of keys that nobody asks for stay out of the shuffles.
    rows = rows.join(small_side(wanted.select(keys).distinct()), keys, "left_semi")
    s = rows.select(*keys, F.col(row_time).alias("_t"), _bucket(F.col(row_time), bucket_seconds).alias("_b"), F.struct(row_time, *values).alias("_s"))
    instants = wanted.select(*keys, F.col(at).alias("_t")).distinct().withColumn("_b", _bucket(F.col("_t"), bucket_seconds))
    nothing = F.lit(None).cast(s.schema["_s"].dataType)

    # 1. Best match inside the instant's own bucket.
    both = s.select(*keys, "_b", "_t", F.lit(0).alias("_k"), "_s").unionByName(
        instants.select(*keys, "_b", "_t", F.lit(1).alias("_k"), nothing.alias("_s"))
    )
    running = Window.partitionBy(*keys, "_b").orderBy("_t", "_k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inside = (
        both.withColumn("_m", F.max("_s").over(running))
        .filter(F.col("_k") == 1)
        .select(*keys, "_b", "_t", F.col("_m").alias("_inside"))
    )

    # 2. Best match in any earlier bucket, from per-bucket last rows.
    last_per_bucket = s.groupBy(*keys, "_b").agg(F.max("_s").alias("_s"))
    bucket_rows = last_per_bucket.select(*keys, "_b", F.lit(1).alias("_k"), "_s").unionByName(
        instants.select(*keys, "_b").distinct().select(*keys, "_b", F.lit(0).alias("_k"), nothing.alias("_s"))
    )
    carried = Window.partitionBy(*keys).orderBy("_b", "_k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = (
        bucket_rows.withColumn("_m", F.max("_s").over(carried))
        .filter(F.col("_k") == 0)
        .select(*keys, "_b", F.col("_m").alias("_before"))
    )
    return inside.join(before, keys + ["_b"], "left").select(
        *keys, F.col("_t").alias(at), F.coalesce("_inside", "_before").alias("match")
    )


def asof_join_snapshots(
    epochs: DataFrame, snapshots: DataFrame, time_col: str = "epoch_start", bucket_seconds: int = 3600
) -> DataFrame:
    """Left as-of join of ``epochs`` to ``snapshots`` per (condition_id, asset_id).

    Returns every epoch row (repeats kept) with ``snapshot_ts`` and the
    matched snapshot's metrics, null when no snapshot is at or before it.
    """
    tie_order = [c for c in ["is_yes", *SNAPSHOT_VALUES, "ingested_at"] if c in snapshots.columns]
    rows = snapshots.withColumnRenamed("timestamp", "snapshot_ts")
    matched = asof_join(epochs, rows, KEYS, time_col, "snapshot_ts", tie_order, bucket_seconds)
    out = epochs.join(matched, KEYS + [time_col], "left")
    return out.select(*[F.col(c) for c in epochs.columns], *[F.col("match")[c].alias(c) for c in ["snapshot_ts", *SNAPSHOT_VALUES]])
