"""YES-frame restatement of a fill.

A binary market has two tokens, YES and NO.  Buying NO at ``p`` is
economically selling YES at ``1 - p``, so every fill is restated as a YES
price and a YES direction.  Price, size, side and dollar volume stay in the
traded token's own frame; only ``canonical_price`` and ``trade_sign`` are in
the YES frame.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

YES_LABEL = "token1"
NO_LABEL = "token2"


def canonical_price(price: Column, is_yes: Column) -> Column:
    """YES keeps its price; NO becomes ``1.0 - price``.  Nulls propagate."""
    return F.when(is_yes, price).otherwise(F.lit(1.0) - price)


def trade_sign(is_yes: Column, side: Column) -> Column:
    """+1 for buying YES or selling NO, -1 for selling YES or buying NO.

    ``side`` must already be normalized; a null side counts as not BUY.
    """
    buys = F.coalesce(side == F.lit("BUY"), F.lit(False))
    return F.when(is_yes == buys, F.lit(1)).otherwise(F.lit(-1)).cast("tinyint")


def checked_trade_sign(is_yes: Column, side: Column) -> Column:
    """Like :func:`trade_sign`, but null when ``side`` is not BUY or SELL."""
    valid = side.isin("BUY", "SELL")
    return F.when(valid, trade_sign(is_yes, side)).cast("tinyint")


def is_yes_label(label: Column) -> Column:
    """Exact label test of the bulk path: anything but ``token1`` is NO."""
    return F.coalesce(label == F.lit(YES_LABEL), F.lit(False))


def resolved_label(label: Column) -> Column:
    """True for ``token1``, False for ``token2``, null for any other label."""
    return F.when(label == F.lit(YES_LABEL), F.lit(True)).when(label == F.lit(NO_LABEL), F.lit(False))


def resolved_asset(asset_id: Column, yes_token: Column, no_token: Column) -> Column:
    """True when the asset is the YES token, False for NO, null for neither."""
    return F.when(asset_id == yes_token, F.lit(True)).when(asset_id == no_token, F.lit(False))
