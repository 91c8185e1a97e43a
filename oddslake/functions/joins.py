"""Join helpers: broadcast a side only when its size is bounded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest side, by the optimizer's size estimate, that a job broadcasts.
BROADCAST_LIMIT_BYTES = 256 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of a plan, an upper bound for scans,
    projections, filters and aggregates without cost-based statistics."""
    stats = df._jdf.queryExecution().optimizedPlan().stats()
    return int(str(stats.sizeInBytes()))


def small_side(df: DataFrame, limit: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Hint a broadcast when the side is proven small, else leave the choice
    to the planner and adaptive execution (sort-merge, skew splitting)."""
    try:
        size = estimated_bytes(df)
    except Exception:
        return df
    return F.broadcast(df) if size <= limit else df
