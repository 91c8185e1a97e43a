"""Market jobs: scrape import, latest versions, token index, compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from oddslake.operators import markets as mk
from oddslake.plans.dataset import SNAPSHOT_CLOCK, load
from oddslake.plans.warehouse import Warehouse
from oddslake.schemas import MARKET_COLUMNS, MARKETS, cast_to
from oddslake.sources.markets import scan_market_meta as bind_meta
from oddslake.sources.markets import scan_markets

MARKETS_TABLE = "markets"


# -- reusable jobs over a warehouse -----------------------------------------


def seed_markets(wh: Warehouse, versions: DataFrame) -> None:
    """Start the market version table with existing versions."""
    wh.append_rows(cast_to(versions, MARKETS), MARKETS_TABLE)


def import_market_versions(wh: Warehouse, raw: DataFrame, meta: DataFrame, now) -> DataFrame:
    """Append scraped markets as new versions; returns the appended rows.

    The table is append-only: versions already there are never touched, and
    the new rows win in the latest view because they carry the run clock.
    The table's total afterwards is kept in ``wh.metrics['market_rows']``.
    """
    rows = mk.market_versions_from_scrape(scan_markets(raw), bind_meta(meta), now)
    wh.append_rows(rows, MARKETS_TABLE)
    wh.metrics["market_rows"] = wh.read(MARKETS_TABLE).count()
    return rows


def compact(wh: Warehouse) -> DataFrame:
    """Replace the market table by each market's winning version."""
    before = wh.read(MARKETS_TABLE)
    compacted = mk.latest_versions(before)
    expected = before.select("condition_id").distinct().count()
    wh.replace_rows(compacted, MARKETS_TABLE, expected_rows=expected)
    return wh.read(MARKETS_TABLE)


# -- dataset entry points ------------------------------------------------------


def scan_markets_csv(spark: SparkSession, root: str) -> DataFrame:
    """The market scrape bound by column name with fixed types."""
    return scan_markets(load(spark, root, "markets_raw"))


def scan_market_meta(spark: SparkSession, root: str) -> DataFrame:
    """Market ids and categories of the category table."""
    return bind_meta(load(spark, root, "market_meta"))


def filter_valid_markets(spark: SparkSession, root: str) -> DataFrame:
    """Scraped markets with a market key and both token ids."""
    return mk.filter_valid_markets(scan_markets_csv(spark, root))


def shape_markets(spark: SparkSession, root: str) -> DataFrame:
    """Valid scraped markets shaped as stored versions (no category)."""
    return mk.shape_markets(filter_valid_markets(spark, root), SNAPSHOT_CLOCK)


def enrich_market_category(spark: SparkSession, root: str) -> DataFrame:
    """Each scraped market with its category, ``'unknown'`` when absent."""
    joined = mk.enrich_market_category(scan_markets_csv(spark, root), scan_market_meta(spark, root))
    return joined.select("id", "condition_id", "category")


def markets_latest(spark: SparkSession, root: str) -> DataFrame:
    """One row per market with its winning version's values."""
    return mk.markets_latest(load(spark, root, "market_versions"))


def market_history(spark: SparkSession, root: str) -> DataFrame:
    """Every market's metadata with the time span in which it held."""
    return mk.market_history(load(spark, root, "market_versions"))


def market_token_index(spark: SparkSession, root: str) -> DataFrame:
    """``condition_id, yes_token, no_token`` from the latest versions."""
    return mk.market_token_index(load(spark, root, "market_versions"))


def import_markets(spark: SparkSession, root: str) -> DataFrame:
    """Load the scrape into a version table seeded with the version log;
    returns the appended rows."""
    wh = Warehouse.fresh(spark)
    seed_markets(wh, load(spark, root, "market_versions"))
    return import_market_versions(wh, load(spark, root, "markets_raw"), load(spark, root, "market_meta"), SNAPSHOT_CLOCK)


def append_markets(spark: SparkSession, root: str) -> DataFrame:
    """The version table after appending an import to the version log."""
    wh = Warehouse.fresh(spark)
    seed_markets(wh, load(spark, root, "market_versions"))
    import_market_versions(wh, load(spark, root, "markets_raw"), load(spark, root, "market_meta"), SNAPSHOT_CLOCK)
    return wh.read(MARKETS_TABLE).select(MARKET_COLUMNS)


def markets_latest_after_import(spark: SparkSession, root: str) -> DataFrame:
    """Latest market metadata after re-importing the scrape."""
    return mk.markets_latest(append_markets(spark, root))


def compact_markets(spark: SparkSession, root: str) -> DataFrame:
    """The version table compacted to each market's winning version."""
    wh = Warehouse.fresh(spark)
    seed_markets(wh, load(spark, root, "market_versions"))
    return compact(wh).select(MARKET_COLUMNS)


# -- DuckDB statements of the same results -------------------------------------

_RANKED_VERSIONS = """
  SELECT *, row_number() OVER (
    PARTITION BY condition_id
    ORDER BY updated_at DESC, asset_ids DESC NULLS LAST, question DESC NULLS LAST,
             category DESC NULLS LAST, resolution_time DESC NULLS LAST,
             created_at DESC NULLS LAST, volume DESC NULLS LAST, neg_risk DESC NULLS LAST,
             active DESC NULLS LAST, end_date_iso DESC NULLS LAST) AS rn
  FROM {source}
"""

MARKETS_LATEST_SQL = (
    "SELECT condition_id, asset_ids, question, category, resolution_time, created_at, volume, "
    "neg_risk, active, end_date_iso, updated_at AS last_updated_at FROM ("
    + _RANKED_VERSIONS.format(source="market_versions")
    + ") WHERE rn = 1"
)

MARKET_TOKEN_INDEX_SQL = (
    "SELECT condition_id, asset_ids[1] AS yes_token, asset_ids[2] AS no_token FROM ("
    + MARKETS_LATEST_SQL
    + ") WHERE len(asset_ids) >= 2"
)

COMPACT_MARKETS_SQL = (
    "SELECT condition_id, asset_ids, question, category, resolution_time, created_at, volume, "
    "neg_risk, active, end_date_iso, updated_at FROM ("
    + _RANKED_VERSIONS.format(source="market_versions")
    + ") WHERE rn = 1"
)

MARKET_HISTORY_SQL = (
    "SELECT condition_id, asset_ids, question, category, resolution_time, created_at, volume, neg_risk, active, "
    "end_date_iso, updated_at AS valid_from, "
    "lead(updated_at) OVER (PARTITION BY condition_id ORDER BY updated_at) AS valid_to FROM ("
    + _RANKED_VERSIONS.format(source="market_versions").replace("PARTITION BY condition_id", "PARTITION BY condition_id, updated_at")
    + ") WHERE rn = 1"
)

SCAN_MARKETS_CSV_SQL = (
    "SELECT id, condition_id, token1, token2, question, createdAt, closedTime, volume, neg_risk FROM markets_raw"
)

SCAN_MARKET_META_SQL = "SELECT market_id, category FROM market_meta"

FILTER_VALID_MARKETS_SQL = (
    SCAN_MARKETS_CSV_SQL + " WHERE condition_id IS NOT NULL AND token1 IS NOT NULL AND token2 IS NOT NULL"
)

SHAPE_MARKETS_SQL = (
    "SELECT condition_id, [token1, token2] AS asset_ids, question, closedTime AS resolution_time, "
    "createdAt AS created_at, coalesce(volume, 0.0) AS volume, coalesce(neg_risk, false) AS neg_risk, "
    "false AS active, '' AS end_date_iso, TIMESTAMPTZ '2025-07-01 00:00:00+00' AS updated_at "
    "FROM markets_raw WHERE condition_id IS NOT NULL AND token1 IS NOT NULL AND token2 IS NOT NULL"
)

ENRICH_MARKET_CATEGORY_SQL = (
    "SELECT m.id, m.condition_id, coalesce(c.category, 'unknown') AS category "
    "FROM markets_raw m LEFT JOIN market_meta c ON m.id = c.market_id"
)
