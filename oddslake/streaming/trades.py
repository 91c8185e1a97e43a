"""Live fills as a stream into the trades table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from oddslake.operators import trades as tr
from oddslake.plans.merging import merge_loads
from oddslake.plans.warehouse import Warehouse
from oddslake.schemas import TRADE_COLUMNS
from oddslake.sources.trades import LIVE_EVENTS, scan_live_events
from oddslake.streaming import ledger

TRADES_TABLE = "trades"
LIVE_REJECTS_TABLE = "live_trade_rejects"


def write_live_batch(wh: Warehouse, events: DataFrame, index: DataFrame, batch_id: int, stream: str) -> None:
    """Canonicalize one micro-batch; append trades and quarantined events.

    Both are written as the batch's own load: a repeated batch replaces what
    it wrote before, and a finished one is skipped.
    """
    if ledger.finished(wh, stream, batch_id):
        return
    load = f"{stream}-{batch_id}"
    with wh.staged(tr.label_live_events(scan_live_events(events), index), "live_batch") as labelled:
        wh.append_load(tr.live_trade_rejects(labelled), LIVE_REJECTS_TABLE, load)
        wh.append_facts(tr.live_trade_rows(labelled, F.current_timestamp()).select(TRADE_COLUMNS), TRADES_TABLE, load)
    ledger.record(wh, stream, batch_id)


def merge_trade_loads(wh: Warehouse) -> int:
    """Merge the loads that live batches left in the trades table, except
    those of a batch that has not ended; returns the number merged."""
    return merge_loads(wh, TRADES_TABLE, ledger.unfinished_loads(wh, TRADES_TABLE))


def live_reject_counts(wh: Warehouse) -> DataFrame:
    """Dropped live events per reason, over all batches so far."""
    return wh.read(LIVE_REJECTS_TABLE).groupBy("reject_reason").agg(F.count(F.lit(1)).alias("event_count"))


def start_live_trades(
    events: DataFrame,
    index_loader: Callable[[], DataFrame],
    wh: Warehouse,
    checkpoint: str,
    stream: str = "live_trades",
    available_now: bool = True,
) -> StreamingQuery:
    """Start the live-trade stream over a streaming frame of fill events.

    ``index_loader`` returns the current market token index and is called
    for every micro-batch.
    """
    stream = ledger.stream_id(stream, checkpoint)

    def each(batch: DataFrame, batch_id: int) -> None:
        write_live_batch(wh, batch, index_loader(), batch_id, stream)

    writer = events.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 minutes")
    return writer.start()


def event_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    """Fill events arriving as Parquet files in ``folder``."""
    reader = spark.readStream.schema(LIVE_EVENTS).option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(folder)
