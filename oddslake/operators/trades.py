"""Fill validation, market join and YES-frame canonicalization.

Three paths restate fills from the YES side:

* bulk (historical import): exact labels after an exact-match filter;
* historical by label: labels and sides normalized, invalid ones rejected;
* live: the traded asset resolved against the market's token pair.

They agree on clean rows.  The market dimension is joined with a
size-checked broadcast, so fact rows are never shuffled for it and a hot
market cannot skew a join task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddslake.functions import text, trades as tf
from oddslake.functions.joins import small_side
from oddslake.functions.time import to_millis
from oddslake.operators.policy import apply_policy, first_reason
from oddslake.schemas import TRADE_COLUMNS
from oddslake.sources.trades import TRADES_RAW

RAW_TRADE_COLUMNS = TRADES_RAW.fieldNames()
MARKET_KEYS = ["condition_id", "token1", "token2"]

TRADE_REASONS = ("unknown_market", "bad_token_label", "bad_side", "bad_price", "null_required")
LIVE_REASONS = ("unknown_market", "unknown_asset", "bad_side", "null_required")


def _market_side(markets: DataFrame) -> DataFrame:
    return markets.select(F.col("id").alias("_market_key"), *MARKET_KEYS)


def join_trades_markets(fills: DataFrame, markets: DataFrame) -> DataFrame:
    """Inner join of fills to scraped markets on ``market_id = id``.

    Every matching market row counts, so a repeated id multiplies its fills.
    """
    side = small_side(_market_side(markets))
    joined = fills.select(RAW_TRADE_COLUMNS).join(side, F.col("market_id") == F.col("_market_key"), "inner")
    return joined.select(*RAW_TRADE_COLUMNS, *MARKET_KEYS)


def valid_trade(label: Column, side: Column, price: Column) -> Column:
    """Exact label, exact direction and ``0 < price < 1`` (NaN fails)."""
    return (
        F.coalesce(label.isin(tf.YES_LABEL, tf.NO_LABEL), F.lit(False))
        & F.coalesce(side.isin("BUY", "SELL"), F.lit(False))
        & F.coalesce((price > 0) & (price < 1) & ~F.isnan(price), F.lit(False))
    )


def filter_valid_trades(fills: DataFrame) -> DataFrame:
    """Fills with an exact token label, taker direction and inner price."""
    return fills.filter(valid_trade(F.col("nonusdc_side"), F.col("taker_direction"), F.col("price")))


def shape_trades(joined: DataFrame) -> DataFrame:
    """Joined fills in the canonicalizer's source shape."""
    return joined.select(
        "condition_id",
        "token1",
        "token2",
        "nonusdc_side",
        "price",
        F.col("usd_amount").alias("dollar_volume"),
        F.col("token_amount").alias("size"),
        F.col("taker_direction").alias("side"),
        to_millis(F.col("timestamp")).alias("timestamp"),
        F.col("transactionHash").alias("transaction_hash"),
    )


def canonicalize_bulk_trades(joined: DataFrame) -> DataFrame:
    """Add ``is_yes``, ``asset_id``, ``canonical_price`` and ``trade_sign``.

    No normalization or validation: any label but ``token1`` is NO and any
    direction but ``BUY`` is SELL.  Meant for rows already filtered by
    :func:`filter_valid_trades`, where it agrees with the other paths.
    """
    is_yes = tf.is_yes_label(F.col("nonusdc_side"))
    return joined.withColumn("is_yes", is_yes).withColumns(
        {
            "asset_id": F.when(F.col("is_yes"), F.col("token1")).otherwise(F.col("token2")),
            "canonical_price": tf.canonical_price(F.col("price"), F.col("is_yes")),
            "trade_sign": tf.trade_sign(F.col("is_yes"), F.col("taker_direction")),
        }
    )


def resolve_token_by_label(joined: DataFrame) -> DataFrame:
    """Normalized label to ``is_yes`` and the traded token id.

    ``' token2'`` and ``'Token1'`` resolve; any other label leaves both null.
    """
    label = text.normalized_label(F.col("nonusdc_side"))
    resolved = tf.resolved_label(label)
    return joined.withColumns({"label": label, "is_yes": resolved}).withColumn(
        "asset_id",
        F.when(F.col("is_yes"), F.col("token1")).when(~F.col("is_yes"), F.col("token2")),
    )


def canonicalize_historical_trades(joined: DataFrame, on_invalid: str = "drop") -> DataFrame:
    """Canonical trades of joined fills, resolved by normalized label.

    Rows whose label is not token1/token2 or whose side is not BUY/SELL after
    normalization are rejected (``bad_token_label``, ``bad_side``).  Price
    and volume are not checked; ``dollar_volume`` is the scraped amount.
    """
    resolved = resolve_token_by_label(joined).withColumn("side_norm", text.normalized_side(F.col("taker_direction")))
    labelled = resolved.withColumn(
        "reject_reason",
        first_reason(
            (F.col("is_yes").isNull(), "bad_token_label"),
            (~F.coalesce(F.col("side_norm").isin("BUY", "SELL"), F.lit(False)), "bad_side"),
        ),
    )
    out = labelled.select(
        "condition_id",
        "asset_id",
        "is_yes",
        "price",
        tf.canonical_price(F.col("price"), F.col("is_yes")).alias("canonical_price"),
        F.col("token_amount").alias("size"),
        F.col("usd_amount").alias("dollar_volume"),
        F.col("side_norm").alias("side"),
        tf.trade_sign(F.col("is_yes"), F.col("side_norm")).alias("trade_sign"),
        "timestamp",
        F.col("transactionHash").alias("transaction_hash"),
        "reject_reason",
    )
    return apply_policy(out, on_invalid)


def label_trades(fills: DataFrame, markets: DataFrame) -> DataFrame:
    """Every fill with its market and first reject reason (null if accepted).

    A left join keeps fills of unknown markets (``unknown_market``); each
    (fill, market) pair is then checked in order: ``bad_token_label``,
    ``bad_side``, ``bad_price``, ``null_required``.
    """
    side = small_side(_market_side(markets).withColumn("_matched", F.lit(True)))
    joined = fills.select(RAW_TRADE_COLUMNS).join(side, F.col("market_id") == F.col("_market_key"), "left")
    label, direction, price = F.col("nonusdc_side"), F.col("taker_direction"), F.col("price")
    token = F.when(label == F.lit(tf.YES_LABEL), F.col("token1")).otherwise(F.col("token2"))
    required = [F.col("condition_id"), token, F.col("token_amount"), F.col("usd_amount"),
                F.col("timestamp"), F.col("transactionHash")]
    any_null = F.lit(False)
    for c in required:
        any_null = any_null | c.isNull()
    reason = first_reason(
        (F.col("_matched").isNull(), "unknown_market"),
        (~F.coalesce(label.isin(tf.YES_LABEL, tf.NO_LABEL), F.lit(False)), "bad_token_label"),
        (~F.coalesce(direction.isin("BUY", "SELL"), F.lit(False)), "bad_side"),
        (~F.coalesce((price > 0) & (price < 1) & ~F.isnan(price), F.lit(False)), "bad_price"),
        (any_null, "null_required"),
    )
    return joined.select(*RAW_TRADE_COLUMNS, *MARKET_KEYS, reason.alias("reject_reason"))


def trade_rows(labelled: DataFrame, now) -> DataFrame:
    """Accepted labelled fills as stored trades, stamped ``ingested_at = now``."""
    accepted = canonicalize_bulk_trades(labelled.filter(F.col("reject_reason").isNull()))
    return accepted.select(
        "condition_id",
        "asset_id",
        "is_yes",
        "price",
        "canonical_price",
        F.col("token_amount").alias("size"),
        F.col("usd_amount").alias("dollar_volume"),
        F.col("taker_direction").alias("side"),
        "trade_sign",
        to_millis(F.col("timestamp")).alias("timestamp"),
        F.col("transactionHash").alias("transaction_hash"),
        F.lit(now).cast("timestamp").alias("ingested_at"),
    ).select(TRADE_COLUMNS)


def trade_rejects(labelled: DataFrame) -> DataFrame:
    """Rejected fills: the eight scraped columns, market key and reason."""
    return labelled.filter(F.col("reject_reason").isNotNull()).select(
        *RAW_TRADE_COLUMNS, "condition_id", "reject_reason"
    )


# --- live fills -------------------------------------------------------------


def label_live_events(events: DataFrame, index: DataFrame) -> DataFrame:
    """Live events with their market's tokens and first reject reason.

    Reasons in order: ``unknown_market`` (not in the token index),
    ``unknown_asset`` (neither token), ``bad_side`` (not BUY/SELL after
    trimming and upper-casing), ``null_required`` (null price or size).
    """
    side = small_side(index.select(F.col("condition_id").alias("_cid"), "yes_token", "no_token"))
    joined = events.join(side, events["condition_id"] == F.col("_cid"), "left")
    side_norm = text.normalized_side(F.col("side"))
    out = joined.withColumns(
        {
            "is_yes": tf.resolved_asset(F.col("asset_id"), F.col("yes_token"), F.col("no_token")),
            "side_norm": side_norm,
        }
    )
    reason = first_reason(
        (F.col("_cid").isNull(), "unknown_market"),
        (F.col("is_yes").isNull(), "unknown_asset"),
        (~F.coalesce(F.col("side_norm").isin("BUY", "SELL"), F.lit(False)), "bad_side"),
        (F.col("price").isNull() | F.col("size").isNull(), "null_required"),
    )
    return out.withColumn("reject_reason", reason).drop("_cid")


def live_trade_columns(labelled: DataFrame) -> list[Column]:
    return [
        F.col("condition_id"),
        F.col("asset_id"),
        F.col("is_yes"),
        F.col("price"),
        tf.canonical_price(F.col("price"), F.col("is_yes")).alias("canonical_price"),
        F.col("size"),
        (F.col("price") * F.col("size")).alias("dollar_volume"),
        F.col("side_norm").alias("side"),
        tf.trade_sign(F.col("is_yes"), F.col("side_norm")).alias("trade_sign"),
        F.col("timestamp"),
        F.col("transaction_hash"),
    ]


def canonicalize_live_trades(events: DataFrame, index: DataFrame, on_invalid: str = "drop") -> DataFrame:
    """Canonical trades of live events; ``dollar_volume = price * size``.

    Unknown markets, unknown assets and invalid sides are rejected; null
    price or size is kept here and propagates (the stored-schema conformer
    removes such rows).
    """
    labelled = label_live_events(events, index)
    reason = F.when(F.col("reject_reason") != F.lit("null_required"), F.col("reject_reason"))
    out = labelled.select(*live_trade_columns(labelled), reason.alias("reject_reason"))
    return apply_policy(out, on_invalid)


def live_trade_rows(labelled: DataFrame, ingested_at: Column) -> DataFrame:
    """Accepted labelled live events as stored trades."""
    accepted = labelled.filter(F.col("reject_reason").isNull())
    return accepted.select(
        *[c if i != 9 else to_millis(F.col("timestamp")).alias("timestamp")
          for i, c in enumerate(live_trade_columns(accepted))],
        ingested_at.cast("timestamp").alias("ingested_at"),
    )


LIVE_EVENT_COLUMNS = [
    "received_at", "condition_id", "asset_id", "price", "size", "side", "timestamp", "transaction_hash",
]


def live_trade_rejects(labelled: DataFrame) -> DataFrame:
    return labelled.filter(F.col("reject_reason").isNotNull()).select(*LIVE_EVENT_COLUMNS, "reject_reason")
