"""Market dimension: validation, shaping, categories and latest versions.

The market table is a version log: a market's current metadata is the
version with the greatest ``updated_at``.  Versions tied on ``updated_at``
are resolved by comparing the whole rows column by column in stored order
(arrays element by element, then by length; strings by code point; false
before true; nulls lowest), so the winner never depends on partitioning or
arrival order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from oddslake.functions.joins import small_side
from oddslake.schemas import MARKET_COLUMNS, MARKET_VALUE_COLUMNS, MARKETS


def filter_valid_markets(raw: DataFrame) -> DataFrame:
    """Keep scraped markets holding a market key and both token ids."""
    return raw.filter(
        F.col("condition_id").isNotNull() & F.col("token1").isNotNull() & F.col("token2").isNotNull()
    )


def shape_markets(valid: DataFrame, now, category: str | None = None) -> DataFrame:
    """Stored market versions stamped with ``now``.

    ``asset_ids = [token1, token2]``; the scrape's times are renamed; a
    missing volume is 0.0 and a missing ``neg_risk`` false; ``active`` is
    false and ``end_date_iso`` empty.  When ``category`` names a column it
    is kept, in its stored place after ``question``.
    """
    cols = ["condition_id", F.array("token1", "token2").alias("asset_ids"), "question"]
    if category is not None:
        cols.append(F.col(category).alias("category"))
    cols += [
        F.col("closedTime").alias("resolution_time"),
        F.col("createdAt").alias("created_at"),
        F.coalesce(F.col("volume"), F.lit(0.0)).alias("volume"),
        F.coalesce(F.col("neg_risk"), F.lit(False)).alias("neg_risk"),
        F.lit(False).alias("active"),
        F.lit("").alias("end_date_iso"),
        F.lit(now).cast("timestamp").alias("updated_at"),
    ]
    return valid.select(cols)


def enrich_market_category(raw: DataFrame, meta: DataFrame) -> DataFrame:
    """Left-join the category table on ``id = market_id``.

    Repeated ids on either side multiply; a missing or null category is
    ``'unknown'``.  Categories are kept exactly as the table has them.
    """
    side = meta.select(F.col("market_id"), F.col("category").alias("_meta_category"))
    joined = raw.join(small_side(side), raw["id"] == side["market_id"], "left")
    return joined.withColumn("category", F.coalesce(F.col("_meta_category"), F.lit("unknown"))).drop(
        "market_id", "_meta_category"
    )


def market_versions_from_scrape(raw: DataFrame, meta: DataFrame, now) -> DataFrame:
    """New market versions from a scrape and its category table.

    Category join, then the validity filter, then the stored shape stamped
    with the run clock.  Text is copied unchanged and nothing is
    deduplicated.
    """
    valid = filter_valid_markets(enrich_market_category(raw, meta))
    return shape_markets(valid, now, category="category")


def version_rank(prefix: str = "") -> Column:
    """The struct whose maximum is the winning version of a market."""
    fields = ["updated_at"] + MARKET_VALUE_COLUMNS
    return F.struct(*[F.col(prefix + c).alias(c) for c in fields])


def latest_versions(versions: DataFrame) -> DataFrame:
    """One row per market with its winning version, in the stored schema.

    One aggregation with map-side partial maxima, so a market with many
    versions is reduced before the shuffle.
    """
    best = versions.groupBy("condition_id").agg(F.max(version_rank()).alias("_win"))
    return best.select(
        "condition_id",
        *[F.col("_win")[c].alias(c) for c in MARKET_VALUE_COLUMNS],
        F.col("_win")["updated_at"].alias("updated_at"),
    ).select([F.col(c).cast(MARKETS[c].dataType) for c in MARKET_COLUMNS])


def markets_latest(versions: DataFrame) -> DataFrame:
    """The read path of market metadata: latest values, ``last_updated_at``."""
    return latest_versions(versions).withColumnRenamed("updated_at", "last_updated_at")


def market_history(versions: DataFrame) -> DataFrame:
    """What was known of each market, and from when until when.

    A version holds from its ``updated_at`` until the market's next one.
    """
    chosen = versions.groupBy("condition_id", "updated_at").agg(F.max(version_rank()).alias("_win"))
    following = Window.partitionBy("condition_id").orderBy("updated_at")
    return chosen.select(
        "condition_id",
        *[F.col("_win")[c].alias(c) for c in MARKET_VALUE_COLUMNS],
        F.col("updated_at").alias("valid_from"),
        F.lead("updated_at").over(following).alias("valid_to"),
    )


def token_pairs(latest: DataFrame) -> DataFrame:
    """``condition_id, yes_token, no_token`` of latest versions, and whether
    the market is ``listed``: whether it has two tokens."""
    return latest.select(
        "condition_id",
        F.get(F.col("asset_ids"), 0).alias("yes_token"),
        F.get(F.col("asset_ids"), 1).alias("no_token"),
        (F.coalesce(F.size("asset_ids"), F.lit(0)) >= 2).alias("listed"),
    )


def market_token_index(versions: DataFrame) -> DataFrame:
    """``condition_id -> (yes_token, no_token)`` from the latest versions.

    Markets whose latest version lists fewer than two tokens are absent.
    """
    return token_pairs(latest_versions(versions)).filter("listed").drop("listed")


def merge_latest(current: DataFrame, arriving: DataFrame) -> DataFrame:
    """Merge arriving versions into a one-row-per-market latest table.

    ``current`` has the ``markets_latest`` columns.  A stored row is
    replaced only by a version that wins over it; replaying the same
    versions leaves the result unchanged.
    """
    as_versions = current.withColumnRenamed("last_updated_at", "updated_at").select(MARKET_COLUMNS)
    return markets_latest(as_versions.unionByName(arriving.select(MARKET_COLUMNS)))
