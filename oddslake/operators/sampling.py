"""Thinning snapshots to the last one per token per tumbling window."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oddslake.schemas import SNAPSHOT_COLUMNS

KEYS = ["condition_id", "asset_id"]
SAMPLED_COLUMNS = [c for c in SNAPSHOT_COLUMNS if c != "ingested_at"]


def _ranked() -> "F.Column":
    values = [c for c in SNAPSHOT_COLUMNS if c not in KEYS and c != "timestamp"]
    return F.struct(F.col("timestamp"), *[F.col(c) for c in values])


def sample_book_snapshots(snapshots: DataFrame, every: str = "30 seconds") -> DataFrame:
    """Last snapshot per (condition_id, asset_id) per epoch-aligned window.

    The greatest timestamp wins; ties go to the greatest row in stored
    column order.  One aggregation with map-side partial maxima, so a hot
    token is reduced before the shuffle.  Works on batch and streaming
    frames (with a watermark on ``timestamp``).
    """
    grouped = snapshots.groupBy(F.window("timestamp", every).alias("_w"), *KEYS).agg(
        F.max(_ranked()).alias("_last")
    )
    values = [c for c in SAMPLED_COLUMNS if c not in KEYS]
    return grouped.select(
        F.col("_w.start").alias("window_start"),
        F.col("_w.end").alias("window_end"),
        *KEYS,
        *[F.col("_last")[c].alias(c) for c in values],
    )
