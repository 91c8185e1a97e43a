"""Live fill jobs over the event feed, as batch; see ``streaming`` for the
stream that writes them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddslake.functions import text
from oddslake.functions import trades as tf
from oddslake.functions.joins import small_side
from oddslake.operators import trades as tr
from oddslake.plans.books import stored_token_index
from oddslake.plans.dataset import SNAPSHOT_CLOCK, load
from oddslake.plans.trades import outcome_counts
from oddslake.plans.warehouse import Warehouse
from oddslake.schemas import conform_trades
from oddslake.sources.trades import scan_live_events

LIVE_OUTCOMES = ("accepted",) + tr.LIVE_REASONS


def _events(spark: SparkSession, root: str) -> DataFrame:
    return scan_live_events(load(spark, root, "live_trade_events"))


def _with_tokens(spark: SparkSession, root: str, keep_unknown_asset: bool) -> DataFrame:
    index = small_side(stored_token_index(spark, root).withColumnRenamed("condition_id", "_cid"))
    joined = _events(spark, root).join(index, F.col("condition_id") == F.col("_cid"), "inner")
    is_yes = tf.resolved_asset(F.col("asset_id"), F.col("yes_token"), F.col("no_token"))
    out = joined.withColumn("is_yes", is_yes)
    return out if keep_unknown_asset else out.filter(F.col("is_yes").isNotNull())


def resolve_token_by_asset(spark: SparkSession, root: str) -> DataFrame:
    """YES, NO or neither for each live event of a known market."""
    return _with_tokens(spark, root, True).select("received_at", "condition_id", "asset_id", "transaction_hash", "is_yes")


def trade_sign(spark: SparkSession, root: str) -> DataFrame:
    """YES-frame direction of each live event of a known token."""
    out = _with_tokens(spark, root, False)
    norm = text.normalized_side(F.col("side"))
    side_norm = F.when(norm.isin("BUY", "SELL"), norm)
    return out.withColumn("side_norm", side_norm).select(
        "received_at", "transaction_hash", "side", "is_yes", "side_norm",
        tf.checked_trade_sign(F.col("is_yes"), F.col("side_norm")).alias("trade_sign"),
    )


def canonicalize_live_trades(spark: SparkSession, root: str) -> DataFrame:
    """Canonical trades of the live events that resolve."""
    return tr.canonicalize_live_trades(_events(spark, root), stored_token_index(spark, root), on_invalid="drop")


def conform_table(spark: SparkSession, root: str) -> DataFrame:
    """Canonical live trades forced into the stored trades schema."""
    return conform_trades(canonicalize_live_trades(spark, root), SNAPSHOT_CLOCK)


def live_trade_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine of live events that can't be stored, with their first
    reason, written and read back."""
    rejects = tr.live_trade_rejects(tr.label_live_events(_events(spark, root), stored_token_index(spark, root)))
    wh = Warehouse.fresh(spark)
    wh.append_rows(rejects, "live_trade_rejects")
    return wh.read("live_trade_rejects").select(rejects.columns)


def live_trade_audit(spark: SparkSession, root: str) -> DataFrame:
    """Outcome counts of every live event."""
    labelled = tr.label_live_events(_events(spark, root), stored_token_index(spark, root))
    outcome = F.coalesce(F.col("reject_reason"), F.lit("accepted"))
    return outcome_counts(labelled.select(outcome.alias("o")), "o", LIVE_OUTCOMES, "event_count")


# -- DuckDB statements of the same results -------------------------------------

_INDEX = (
    "SELECT condition_id AS cid, asset_ids[1] AS yes_token, asset_ids[2] AS no_token FROM ("
    "SELECT *, row_number() OVER (PARTITION BY condition_id ORDER BY updated_at DESC, asset_ids DESC NULLS LAST, "
    "question DESC NULLS LAST, category DESC NULLS LAST, resolution_time DESC NULLS LAST, created_at DESC NULLS LAST, "
    "volume DESC NULLS LAST, neg_risk DESC NULLS LAST, active DESC NULLS LAST, end_date_iso DESC NULLS LAST) AS rn "
    "FROM market_versions) WHERE rn = 1 AND len(asset_ids) >= 2"
)

_SIDE = "upper(regexp_replace(side, '^\\s+|\\s+$', '', 'g'))"

_LABELLED = (
    "SELECT e.*, i.cid, i.yes_token, i.no_token, "
    "CASE WHEN e.asset_id = i.yes_token THEN true WHEN e.asset_id = i.no_token THEN false END AS is_yes, "
    + _SIDE + " AS side_norm FROM live_trade_events e LEFT JOIN (" + _INDEX + ") i ON e.condition_id = i.cid"
)

_REASON = (
    "CASE WHEN cid IS NULL THEN 'unknown_market' WHEN is_yes IS NULL THEN 'unknown_asset' "
    "WHEN NOT coalesce(side_norm IN ('BUY', 'SELL'), false) THEN 'bad_side' "
    "WHEN price IS NULL OR size IS NULL THEN 'null_required' END"
)

_CANONICAL = (
    "condition_id, asset_id, is_yes, price, CASE WHEN is_yes THEN price ELSE 1.0::DOUBLE - price END AS canonical_price, "
    "size, price * size AS dollar_volume, side_norm AS side, "
    "CAST(CASE WHEN is_yes = (side_norm = 'BUY') THEN 1 ELSE -1 END AS TINYINT) AS trade_sign"
)

CANONICALIZE_LIVE_TRADES_SQL = (
    "SELECT " + _CANONICAL + ", timestamp, transaction_hash FROM (SELECT *, " + _REASON + " AS reason FROM ("
    + _LABELLED + ")) WHERE reason IS NULL OR reason = 'null_required'"
)

CONFORM_TABLE_SQL = (
    "SELECT " + _CANONICAL + ", date_trunc('millisecond', timestamp) AS timestamp, transaction_hash, "
    "TIMESTAMPTZ '2025-07-01 00:00:00+00' AS ingested_at FROM (SELECT *, " + _REASON + " AS reason FROM ("
    + _LABELLED + ")) WHERE reason IS NULL"
)

LIVE_TRADE_REJECTS_SQL = (
    "SELECT received_at, condition_id, asset_id, price, size, side, timestamp, transaction_hash, reason AS reject_reason "
    "FROM (SELECT *, " + _REASON + " AS reason FROM (" + _LABELLED + ")) WHERE reason IS NOT NULL"
)

LIVE_TRADE_AUDIT_SQL = (
    "SELECT o.outcome, CAST(count(r.outcome) AS BIGINT) AS event_count FROM (VALUES ('accepted'), ('unknown_market'), "
    "('unknown_asset'), ('bad_side'), ('null_required')) o(outcome) LEFT JOIN (SELECT coalesce(" + _REASON
    + ", 'accepted') AS outcome FROM (" + _LABELLED + ")) r ON o.outcome = r.outcome GROUP BY o.outcome"
)

RESOLVE_TOKEN_BY_ASSET_SQL = (
    "SELECT received_at, condition_id, asset_id, transaction_hash, is_yes FROM (" + _LABELLED + ") WHERE cid IS NOT NULL"
)

TRADE_SIGN_SQL = (
    "SELECT received_at, transaction_hash, side, is_yes, CASE WHEN side_norm IN ('BUY', 'SELL') THEN side_norm END AS side_norm, "
    "CAST(CASE WHEN side_norm IN ('BUY', 'SELL') THEN CASE WHEN is_yes = (side_norm = 'BUY') THEN 1 ELSE -1 END END AS TINYINT) AS trade_sign "
    "FROM (" + _LABELLED + ") WHERE cid IS NOT NULL AND is_yes IS NOT NULL"
)
