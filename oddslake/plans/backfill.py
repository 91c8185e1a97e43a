"""Gap backfill job: live trades table completed from the historical scrape."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddslake.operators import backfill as bf
from oddslake.operators import markets as mk
from oddslake.operators import trades as tr
from oddslake.plans.dataset import SNAPSHOT_CLOCK, load
from oddslake.plans.trades import TRADES_TABLE
from oddslake.plans.warehouse import LOAD, Warehouse, new_load
from oddslake.schemas import TRADE_COLUMNS, conform_trades
from oddslake.sources.markets import scan_markets
from oddslake.sources.trades import scan_live_events, scan_trades


def backfill_trades(wh: Warehouse, historical: DataFrame, bucket: str = "hour", table: str = TRADES_TABLE) -> DataFrame:
    """Append to ``table`` the historical trades the live feed missed.

    ``historical`` holds canonical trades in the stored schema.  Returns the
    added trades, read back from the table.
    """
    load = new_load("backfill")
    live = wh.read(table)
    with wh.staged(bf.live_coverage(live, bucket), "live_coverage") as covered:
        # Staged, since they are computed from the table they go into.
        with wh.staged(bf.gap_fills(live, historical, bucket, covered).select(TRADE_COLUMNS), "gap_fills") as fills:
            wh.append_facts(fills, table, load)
    return wh.read(table).filter(F.col(LOAD) == load).select(TRADE_COLUMNS)


def backfill_trade_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Store the live feed's trades, then fill the hours it missed from the
    historical fills; returns the trades added by the backfill."""
    wh = Warehouse.fresh(spark)
    index = wh.lookup(mk.market_token_index(load(spark, root, "market_versions")), "token_index")
    live = tr.canonicalize_live_trades(scan_live_events(load(spark, root, "live_trade_events")), index, on_invalid="drop")
    wh.append_facts(conform_trades(live, SNAPSHOT_CLOCK), TRADES_TABLE)
    fills = scan_trades(load(spark, root, "trades_raw"))
    markets = scan_markets(load(spark, root, "markets_raw"))
    historical = tr.trade_rows(tr.label_trades(fills, markets), SNAPSHOT_CLOCK)
    return backfill_trades(wh, historical)
