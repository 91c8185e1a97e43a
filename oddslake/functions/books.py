"""Order-book metrics computed within each snapshot row.

A snapshot holds two unsorted lists of ``{price, size}`` levels.  Every
metric reduces those arrays inside the row, so no explode, shuffle or
Python call is needed.  Array field access, array casts, ``array_max`` and
``array_join`` are compiled with the rest of the stage; the one lambda
left per side is the depth fold.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEPTH_PCT = 0.05

# A decimal number: optional sign, digits with an optional fraction (or a
# bare fraction), optional exponent.
DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

# The texts of one list are checked as one joined string: items joined by
# SEP, a null item written as NULL_MARK (which no decimal contains).
SEP = "\u0001"
NULL_MARK = "\u0002"
VALID_MARK = "\u0003"
_WHOLE_ITEM = "(?<![^" + SEP + "])(?:" + DECIMAL + ")(?![^" + SEP + "])"

_INF = float("inf")


def texts_decimal(texts: Column) -> Column:
    """True when every item of an ``array<string>`` is a decimal text; true
    for an empty list and null for a null one.

    One pass over the joined list instead of one match per item: every item
    that is a decimal becomes VALID_MARK, and nothing else may be left.  The
    pass handles one item at a time, so lists can have any length.
    """
    joined = F.array_join(texts, SEP, NULL_MARK)
    marked = F.concat(F.regexp_replace(joined, _WHOLE_ITEM, VALID_MARK), F.lit(SEP))
    whole = ~joined.contains(VALID_MARK) & (marked == F.repeat(F.lit(VALID_MARK + SEP), F.size(texts)))
    return F.when(texts.isNull(), F.lit(None).cast("boolean")).when(F.size(texts) == 0, F.lit(True)).otherwise(whole)


def finite(values: Column) -> Column:
    """No infinite item in an ``array<double>`` (a decimal text can overflow)."""
    return ~(F.array_contains(values, F.lit(_INF)) | F.array_contains(values, F.lit(-_INF)))


def prices(levels: Column) -> Column:
    """Prices of a ``{price, size}`` list as doubles, in list order."""
    return levels["price"].try_cast("array<double>")


def sizes(levels: Column) -> Column:
    return levels["size"].try_cast("array<double>")


def levels_readable(levels: Column) -> Column:
    """True when every price and size of the list is a finite decimal text."""
    texts_ok = texts_decimal(levels["price"]) & texts_decimal(levels["size"])
    return texts_ok & F.coalesce(finite(prices(levels)) & finite(sizes(levels)), F.lit(True))


def best_bid(bid_prices: Column) -> Column:
    return F.array_max(bid_prices)


def best_ask(ask_prices: Column) -> Column:
    return F.array_min(ask_prices)


def mid_price(bid: Column, ask: Column) -> Column:
    return (bid + ask) / F.lit(2.0)


def spread_bps(bid: Column, ask: Column, mid: Column) -> Column:
    return (ask - bid) / mid * F.lit(10000.0)


def _depth(price_list: Column, size_list: Column, keep) -> Column:
    pairs = F.arrays_zip(price_list.alias("p"), size_list.alias("s"))
    return F.aggregate(
        pairs,
        F.lit(0.0),
        lambda acc, x: F.when(keep(x["p"]), acc + x["p"] * x["s"]).otherwise(acc),
    )


def bid_depth(bid_prices: Column, bid_sizes: Column, mid: Column, depth_pct: float = DEPTH_PCT) -> Column:
    """Notional of bids priced at or above ``mid * (1 - depth_pct)``."""
    bound = mid * (F.lit(1.0) - F.lit(float(depth_pct)))
    return _depth(bid_prices, bid_sizes, lambda p: p >= bound)


def ask_depth(ask_prices: Column, ask_sizes: Column, mid: Column, depth_pct: float = DEPTH_PCT) -> Column:
    """Notional of asks priced at or below ``mid * (1 + depth_pct)``."""
    bound = mid * (F.lit(1.0) + F.lit(float(depth_pct)))
    return _depth(ask_prices, ask_sizes, lambda p: p <= bound)


def imbalance(bid_side: Column, ask_side: Column) -> Column:
    """Bid depth as a share of total near-mid depth; 0.5 when there is none."""
    total = bid_side + ask_side
    return F.when(total > F.lit(0.0), bid_side / total).otherwise(F.lit(0.5))


def level_count(levels: Column) -> Column:
    return F.size(levels).cast("bigint")
