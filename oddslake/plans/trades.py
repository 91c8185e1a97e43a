"""Historical fill jobs: join, validation, canonicalization and import."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddslake.operators import trades as tr
from oddslake.plans import markets as market_jobs
from oddslake.plans.dataset import SNAPSHOT_CLOCK, load, require
from oddslake.plans.warehouse import MONTH, Warehouse
from oddslake.schemas import TRADE_COLUMNS
from oddslake.sources.markets import scan_markets
from oddslake.sources.trades import scan_trades

TRADES_TABLE = "trades"
TRADE_REJECTS_TABLE = "trade_rejects"
TRADE_OUTCOMES = ("accepted",) + tr.TRADE_REASONS


def historical_inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return scan_trades(load(spark, root, "trades_raw")), scan_markets(load(spark, root, "markets_raw"))


def outcome_counts(outcomes: DataFrame, column: str, labels: tuple[str, ...], count_name: str) -> DataFrame:
    """Counts per outcome label, with a zero row for every absent label.

    The grouped counts have at most one row per label, so they are
    broadcast to the fixed label list.
    """
    spark = outcomes.sparkSession
    wanted = spark.createDataFrame([(label,) for label in labels], "outcome string")
    counted = outcomes.groupBy(F.col(column).alias("outcome")).agg(F.count(F.lit(1)).alias("_n"))
    return wanted.join(F.broadcast(counted), "outcome", "left").select(
        "outcome", F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias(count_name)
    )


def import_trade_rows(wh: Warehouse, fills: DataFrame, markets: DataFrame, now) -> None:
    """Validate, canonicalize and append fills; quarantine the rejects.

    Fills are labelled once and staged; rejects go to the quarantine table
    and accepted rows to the month-partitioned trades table.  Counts per
    reason, and the trades table's total afterwards, are kept in
    ``wh.metrics['trade_outcomes']`` and ``wh.metrics['trade_rows']``.
    """
    with wh.staged(tr.label_trades(fills, markets), "labelled_fills") as labelled:
        wh.append_rows(tr.trade_rejects(labelled), TRADE_REJECTS_TABLE)
        counts = labelled.agg(
            *[F.count_if(F.col("reject_reason") == F.lit(r)).alias(r) for r in tr.TRADE_REASONS],
            F.count_if(F.col("reject_reason").isNull()).alias("accepted"),
        )
        wh.metrics["trade_outcomes"] = counts.first().asDict()
        wh.append_facts(tr.trade_rows(labelled, now), TRADES_TABLE, rows=wh.metrics["trade_outcomes"]["accepted"])
    wh.metrics["trade_rows"] = wh.read(TRADES_TABLE).count()


def load_trades(spark: SparkSession, root: str) -> tuple[Warehouse, DataFrame]:
    wh = Warehouse.fresh(spark)
    fills, markets = historical_inputs(spark, root)
    import_trade_rows(wh, fills, markets, SNAPSHOT_CLOCK)
    return wh, wh.read(TRADES_TABLE)


def stored_trades(spark: SparkSession, root: str) -> DataFrame:
    """The trades one import writes, read back from the stored table."""
    return load_trades(spark, root)[1].select(TRADE_COLUMNS)


# -- dataset entry points ------------------------------------------------------


def scan_trades_csv(spark: SparkSession, root: str) -> DataFrame:
    """The fills scrape bound by column name with fixed types."""
    return historical_inputs(spark, root)[0]


def join_trades_markets(spark: SparkSession, root: str) -> DataFrame:
    """Each fill with its market key and both token ids (inner join)."""
    return tr.join_trades_markets(*historical_inputs(spark, root))


def filter_valid_trades(spark: SparkSession, root: str) -> DataFrame:
    """Fills with exact labels and directions and ``0 < price < 1``."""
    return tr.filter_valid_trades(scan_trades_csv(spark, root))


def shape_trades(spark: SparkSession, root: str) -> DataFrame:
    """Joined valid fills in the canonicalizer's source shape."""
    return tr.shape_trades(tr.filter_valid_trades(join_trades_markets(spark, root)))


def canonical_price(spark: SparkSession, root: str) -> DataFrame:
    """YES-frame price of every valid fill."""
    valid = filter_valid_trades(spark, root)
    is_yes = F.col("nonusdc_side") == F.lit("token1")
    return valid.select(
        "market_id", "transactionHash", "timestamp", "nonusdc_side", "price",
        is_yes.alias("is_yes"),
        F.when(is_yes, F.col("price")).otherwise(F.lit(1.0) - F.col("price")).alias("canonical_price"),
    )


def resolve_token_by_label(spark: SparkSession, root: str) -> DataFrame:
    """Token label to YES/NO and the traded token id, per joined fill."""
    out = tr.resolve_token_by_label(join_trades_markets(spark, root))
    return out.select("market_id", "transactionHash", "timestamp", "nonusdc_side", "is_yes", "asset_id")


def canonicalize_bulk_trades(spark: SparkSession, root: str) -> DataFrame:
    """YES-frame columns of every joined fill, without validation."""
    out = tr.canonicalize_bulk_trades(join_trades_markets(spark, root))
    return out.select(
        "market_id", "condition_id", "nonusdc_side", "taker_direction", "price", "timestamp",
        "transactionHash", "is_yes", "asset_id", "canonical_price", "trade_sign",
    )


def canonicalize_historical_trades(spark: SparkSession, root: str) -> DataFrame:
    """Canonical trades of joined fills by normalized label and side."""
    return tr.canonicalize_historical_trades(join_trades_markets(spark, root), on_invalid="drop")


def import_trades(spark: SparkSession, root: str) -> DataFrame:
    """Validated canonical fills appended to the month-partitioned table."""
    return stored_trades(spark, root)


def write_trades(spark: SparkSession, root: str) -> DataFrame:
    """The trades table read back, with its ``yyyymm`` partition value."""
    return load_trades(spark, root)[1].select(*TRADE_COLUMNS, MONTH)


def trade_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine of refused fills with their first reason."""
    wh, _ = load_trades(spark, root)
    return wh.read(TRADE_REJECTS_TABLE).select(*tr.RAW_TRADE_COLUMNS, "condition_id", "reject_reason")


def trade_import_audit(spark: SparkSession, root: str) -> DataFrame:
    """Outcome counts of every (fill, market) pair of one import."""
    fills, markets = historical_inputs(spark, root)
    labelled = tr.label_trades(fills, markets)
    outcome = F.coalesce(F.col("reject_reason"), F.lit("accepted"))
    return outcome_counts(labelled.select(outcome.alias("o")), "o", TRADE_OUTCOMES, "row_count")


def audit_trade_invariants(spark: SparkSession, root: str) -> DataFrame:
    """Stored trades breaking each documented invariant."""
    trades = stored_trades(spark, root)
    totals = trades.agg(
        F.count_if(~F.coalesce((F.col("canonical_price") > 0) & (F.col("canonical_price") < 1), F.lit(False))).alias("canonical_price_range"),
        F.count_if(~F.coalesce(F.col("trade_sign").isin(-1, 1), F.lit(False))).alias("trade_sign_domain"),
        F.count_if(~F.coalesce(F.col("dollar_volume") > 0, F.lit(False))).alias("dollar_volume_positive"),
    )
    return totals.select(
        F.explode(
            F.array(
                *[F.struct(F.lit(r).alias("rule"), F.col(r).cast("bigint").alias("violations"))
                  for r in ("canonical_price_range", "trade_sign_domain", "dollar_volume_positive")]
            )
        ).alias("r")
    ).select("r.rule", "r.violations")


def trades_in_range(spark: SparkSession, root: str) -> DataFrame:
    """Stored trades in [2025-03-15, 2025-04-02 12:00), month-pruned."""
    from datetime import datetime, timezone

    wh, _ = load_trades(spark, root)
    start = datetime(2025, 3, 15, tzinfo=timezone.utc)
    end = datetime(2025, 4, 2, 12, tzinfo=timezone.utc)
    return wh.read_range(TRADES_TABLE, start, end).select(TRADE_COLUMNS)


def rerun(wh: Warehouse, fills: DataFrame, markets: DataFrame, now) -> None:
    """Load fills again, replacing (not appending to) every month they touch."""
    with wh.staged(tr.trade_rows(tr.label_trades(fills, markets), now), TRADES_TABLE) as rows:
        wh.replace_months(rows, TRADES_TABLE)


def import_historical(spark: SparkSession, root: str, markets: bool = True, trades: bool = True) -> DataFrame:
    """Import markets, then trades (either optional); report both sizes."""
    require(spark, root, *(["markets_raw", "market_meta", "market_versions"] if markets else []),
            *(["trades_raw", "markets_raw"] if trades else []))
    wh = Warehouse.fresh(spark)
    if markets:
        market_jobs.seed_markets(wh, load(spark, root, "market_versions"))
        market_jobs.import_market_versions(wh, load(spark, root, "markets_raw"), load(spark, root, "market_meta"), SNAPSHOT_CLOCK)
    if trades:
        import_trade_rows(wh, *historical_inputs(spark, root), SNAPSHOT_CLOCK)
    return table_counts(wh, [("markets", market_jobs.MARKETS_TABLE), ("trades", TRADES_TABLE)])


def table_counts(wh: Warehouse, tables: list[tuple[str, str]]) -> DataFrame:
    """``table_name, row_count`` of whole stored tables."""
    frames = [wh.count(t).select(F.lit(label).alias("table_name"), "row_count") for label, t in tables]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# -- DuckDB statements of the same results -------------------------------------

SCAN_TRADES_CSV_SQL = (
    "SELECT market_id, nonusdc_side, taker_direction, price, usd_amount, token_amount, timestamp, "
    "transactionHash FROM trades_raw"
)

_VALID = (
    "nonusdc_side IN ('token1', 'token2') AND taker_direction IN ('BUY', 'SELL') "
    "AND price > 0 AND price < 1 AND NOT isnan(price)"
)

FILTER_VALID_TRADES_SQL = SCAN_TRADES_CSV_SQL + " WHERE " + _VALID

JOIN_TRADES_MARKETS_SQL = (
    "SELECT t.market_id, t.nonusdc_side, t.taker_direction, t.price, t.usd_amount, t.token_amount, "
    "t.timestamp, t.transactionHash, m.condition_id, m.token1, m.token2 "
    "FROM trades_raw t JOIN markets_raw m ON t.market_id = m.id"
)

SHAPE_TRADES_SQL = (
    "SELECT condition_id, token1, token2, nonusdc_side, price, usd_amount AS dollar_volume, "
    "token_amount AS size, taker_direction AS side, date_trunc('millisecond', timestamp) AS timestamp, "
    "transactionHash AS transaction_hash FROM (" + JOIN_TRADES_MARKETS_SQL + ") WHERE " + _VALID
)

CANONICAL_PRICE_SQL = (
    "SELECT market_id, transactionHash, timestamp, nonusdc_side, price, nonusdc_side = 'token1' AS is_yes, "
    "CASE WHEN nonusdc_side = 'token1' THEN price ELSE 1.0::DOUBLE - price END AS canonical_price "
    "FROM trades_raw WHERE " + _VALID
)

RESOLVE_TOKEN_BY_LABEL_SQL = (
    "SELECT market_id, transactionHash, timestamp, nonusdc_side, "
    "CASE lower(trim(nonusdc_side, ' \t\n\r\x0b\x0c')) WHEN 'token1' THEN true WHEN 'token2' THEN false END AS is_yes, "
    "CASE lower(trim(nonusdc_side, ' \t\n\r\x0b\x0c')) WHEN 'token1' THEN token1 WHEN 'token2' THEN token2 END AS asset_id "
    "FROM (" + JOIN_TRADES_MARKETS_SQL + ")"
)

CANONICALIZE_BULK_TRADES_SQL = (
    "SELECT market_id, condition_id, nonusdc_side, taker_direction, price, timestamp, transactionHash, "
    "coalesce(nonusdc_side = 'token1', false) AS is_yes, "
    "CASE WHEN coalesce(nonusdc_side = 'token1', false) THEN token1 ELSE token2 END AS asset_id, "
    "CASE WHEN coalesce(nonusdc_side = 'token1', false) THEN price ELSE 1.0::DOUBLE - price END AS canonical_price, "
    "CAST(CASE WHEN coalesce(nonusdc_side = 'token1', false) = coalesce(taker_direction = 'BUY', false) "
    "THEN 1 ELSE -1 END AS TINYINT) AS trade_sign FROM (" + JOIN_TRADES_MARKETS_SQL + ")"
)

_LABELLED = (
    "SELECT t.*, m.condition_id, m.token1, m.token2, m.id IS NOT NULL AS matched FROM trades_raw t "
    "LEFT JOIN markets_raw m ON t.market_id = m.id"
)

_REASON = (
    "CASE WHEN NOT matched THEN 'unknown_market' "
    "WHEN NOT coalesce(nonusdc_side IN ('token1', 'token2'), false) THEN 'bad_token_label' "
    "WHEN NOT coalesce(taker_direction IN ('BUY', 'SELL'), false) THEN 'bad_side' "
    "WHEN NOT coalesce(price > 0 AND price < 1 AND NOT isnan(price), false) THEN 'bad_price' "
    "WHEN condition_id IS NULL OR (CASE WHEN nonusdc_side = 'token1' THEN token1 ELSE token2 END) IS NULL "
    "OR token_amount IS NULL OR usd_amount IS NULL OR timestamp IS NULL OR transactionHash IS NULL "
    "THEN 'null_required' END"
)

IMPORT_TRADES_SQL = (
    "SELECT condition_id, CASE WHEN nonusdc_side = 'token1' THEN token1 ELSE token2 END AS asset_id, "
    "nonusdc_side = 'token1' AS is_yes, price, "
    "CASE WHEN nonusdc_side = 'token1' THEN price ELSE 1.0::DOUBLE - price END AS canonical_price, "
    "token_amount AS size, usd_amount AS dollar_volume, taker_direction AS side, "
    "CAST(CASE WHEN (nonusdc_side = 'token1') = (taker_direction = 'BUY') THEN 1 ELSE -1 END AS TINYINT) AS trade_sign, "
    "date_trunc('millisecond', timestamp) AS timestamp, transactionHash AS transaction_hash, "
    "TIMESTAMPTZ '2025-07-01 00:00:00+00' AS ingested_at FROM (" + _LABELLED + ") WHERE " + _REASON + " IS NULL"
)

WRITE_TRADES_SQL = (
    "SELECT *, CAST(year(timestamp AT TIME ZONE 'UTC') * 100 + month(timestamp AT TIME ZONE 'UTC') AS INTEGER) AS yyyymm "
    "FROM (" + IMPORT_TRADES_SQL + ")"
)

TRADE_REJECTS_SQL = (
    "SELECT market_id, nonusdc_side, taker_direction, price, usd_amount, token_amount, timestamp, "
    "transactionHash, condition_id, reason AS reject_reason FROM (SELECT *, " + _REASON + " AS reason FROM ("
    + _LABELLED + ")) WHERE reason IS NOT NULL"
)

TRADE_IMPORT_AUDIT_SQL = (
    "SELECT o.outcome, CAST(count(r.outcome) AS BIGINT) AS row_count FROM (VALUES ('accepted'), "
    "('unknown_market'), ('bad_token_label'), ('bad_side'), ('bad_price'), ('null_required')) o(outcome) "
    "LEFT JOIN (SELECT coalesce(" + _REASON + ", 'accepted') AS outcome FROM (" + _LABELLED + ")) r "
    "ON o.outcome = r.outcome GROUP BY o.outcome"
)

AUDIT_TRADE_INVARIANTS_SQL = (
    "SELECT 'canonical_price_range' AS rule, CAST(count(*) FILTER (WHERE NOT coalesce(canonical_price > 0 AND canonical_price < 1, false)) AS BIGINT) AS violations FROM (" + IMPORT_TRADES_SQL + ") "
    "UNION ALL SELECT 'trade_sign_domain', CAST(count(*) FILTER (WHERE NOT coalesce(trade_sign IN (-1, 1), false)) AS BIGINT) FROM (" + IMPORT_TRADES_SQL + ") "
    "UNION ALL SELECT 'dollar_volume_positive', CAST(count(*) FILTER (WHERE NOT coalesce(dollar_volume > 0, false)) AS BIGINT) FROM (" + IMPORT_TRADES_SQL + ")"
)

TRADES_IN_RANGE_SQL = (
    "SELECT * FROM (" + IMPORT_TRADES_SQL + ") WHERE timestamp >= TIMESTAMPTZ '2025-03-15 00:00:00+00' "
    "AND timestamp < TIMESTAMPTZ '2025-04-02 12:00:00+00'"
)

IMPORT_HISTORICAL_SQL = (
    "SELECT 'markets' AS table_name, CAST((SELECT count(*) FROM market_versions) + (SELECT count(*) FROM ("
    + "SELECT 1 FROM markets_raw m LEFT JOIN market_meta c ON m.id = c.market_id "
    "WHERE m.condition_id IS NOT NULL AND m.token1 IS NOT NULL AND m.token2 IS NOT NULL"
    + ")) AS BIGINT) AS row_count UNION ALL SELECT 'trades', CAST(count(*) AS BIGINT) FROM (" + IMPORT_TRADES_SQL + ")"
)
