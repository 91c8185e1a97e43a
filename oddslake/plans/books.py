"""Order-book jobs: line checks, snapshot metrics and the snapshot import."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from oddslake.functions.text import has_text, strip_space
from oddslake.operators import asof as asof_ops
from oddslake.operators import books as bk
from oddslake.operators import markets as mk
from oddslake.operators import sampling
from oddslake.plans.dataset import BOOK_ARCHIVE, BOOK_ROOT, SNAPSHOT_CLOCK, load
from oddslake.plans.trades import outcome_counts
from oddslake.plans.merging import merge_loads
from oddslake.plans.warehouse import MERGED, MONTH, Warehouse, new_load
from oddslake.schemas import SNAPSHOT_COLUMNS
from oddslake.sources.books import (
    FILE_LINES_DDL, book_file_pattern, book_files_in, decompress_files, lines_of_readable_files, scan_book_lines,
)

SNAPSHOTS_TABLE = "orderbook_snapshots"
BOOK_REJECTS_TABLE = "book_rejects"
FILES_DONE_TABLE = "book_files_done"
# How much a book import reads before it records its files as done.
LINES_PER_GROUP = 100_000_000
BYTES_PER_GROUP = 100 << 30
BOOK_OUTCOMES = ("accepted",) + bk.BOOK_REASONS


def import_book_lines(
    wh: Warehouse,
    lines: DataFrame,
    index: DataFrame,
    ingested_at: Column,
    resume: bool = False,
    job: str = "books",
    batch: int | None = None,
    files: DataFrame | None = None,
) -> str:
    """Check every line, quarantine rejects and append accepted snapshots.

    Refuses to start with an empty token index.  Lines are parsed once into
    staged outcomes (reason and metrics, not the raw text), which the
    quarantine, the snapshots and the file table are written from.

    The file table comes last and marks the load as finished.  Whatever a
    stopped run of the same ``job`` left without it is removed first, so each
    line is stored once.  With ``resume``, finished files are skipped; a
    ``batch`` number that is already finished is not loaded again.

    ``files`` (``file_path, file_error``) lists the files read, if known, so
    that empty and unreadable ones are recorded too.  Returns the load's id.
    """
    load = new_load(job) if batch is None else f"{job}-{batch}"
    finished = wh.loads(FILES_DONE_TABLE)
    if load in finished:
        return load
    for table in (BOOK_REJECTS_TABLE, SNAPSHOTS_TABLE):
        wh.drop_loads(table, {x for x in wh.loads(table) - finished if x.startswith(job + "-")})
    if resume and wh.exists(FILES_DONE_TABLE):
        lines = lines.join(wh.read(FILES_DONE_TABLE).select("file_path"), "file_path", "left_anti")
    with wh.staged(index, "token_index") as stored_index:
        if stored_index.isEmpty():
            raise RuntimeError("the market token index is empty; import markets first")
        labelled = bk.label_books(lines, stored_index).withColumn("ingested_at", ingested_at.cast("timestamp"))
        with wh.staged(labelled, "book_outcomes") as staged:
            outcomes = bk.discard_failed_files(staged)
            wh.append_load(bk.book_rejects(outcomes), BOOK_REJECTS_TABLE, load)
            wh.append_facts(outcomes.filter(F.col("reject_reason").isNull()).select(SNAPSHOT_COLUMNS), SNAPSHOTS_TABLE, load)
            wh.append_load(file_results(outcomes, files), FILES_DONE_TABLE, load)
    return load


def file_groups(files: DataFrame, size: str, group_size: int) -> list[tuple[str, str]]:
    """The first and last path of groups of files, in path order.

    ``files`` has one row per file; a group ends with the file that brings the
    sum of column ``size`` to ``group_size``.
    """
    # One short row per file, so a single task can add them up.
    so_far = F.sum(size).over(Window.orderBy("file_path")) - F.col(size)
    grouped = files.select("file_path", F.floor(so_far / F.lit(group_size)).alias("_group"))
    ends = grouped.groupBy("_group").agg(F.min("file_path"), F.max("file_path")).orderBy("_group")
    return [(r[1], r[2]) for r in ends.collect()]


def files_to_do(wh: Warehouse, files: DataFrame) -> DataFrame:
    if not wh.exists(FILES_DONE_TABLE):
        return files
    return files.join(wh.read(FILES_DONE_TABLE).select("file_path"), "file_path", "left_anti")


def import_books_by_group(
    wh: Warehouse, lines: DataFrame, index: DataFrame, ingested_at: Column, lines_per_group: int = LINES_PER_GROUP
) -> int:
    """Import a line table group by group; returns the number of groups.

    A group is a range of paths, so a table in path order is read about once.
    Each is recorded as it ends: started again after a stop, the import goes
    on with the files that are not finished.
    """
    waiting = files_to_do(wh, lines.groupBy("file_path").agg(F.count("*").alias("line_count")))
    groups = file_groups(waiting, "line_count", lines_per_group)
    for first, last in groups:
        import_book_lines(wh, lines.filter(F.col("file_path").between(first, last)), index, ingested_at, resume=True)
    return len(groups)


def import_book_folder(
    wh: Warehouse, folder: str, index: DataFrame, ingested_at: Column, bytes_per_group: int = BYTES_PER_GROUP
) -> int:
    """Import the compressed files of a folder group by group, as
    :func:`import_books_by_group` does with lines."""
    files = book_files_in(wh.spark, folder).withColumnRenamed("path", "file_path")
    groups = file_groups(files_to_do(wh, files), "length", bytes_per_group)
    for first, last in groups:
        group = files_to_do(wh, files.filter(F.col("file_path").between(first, last)))
        import_book_files(wh, group.select(F.col("file_path").alias("path")), index, ingested_at)
    return len(groups)


def import_book_files(
    wh: Warehouse, files: DataFrame, index: DataFrame, ingested_at: Column, job: str = "book_files", batch: int | None = None
) -> str:
    """Decompress whole files and import their lines.

    ``files`` has one row per file: its ``path`` and, unless it is to be read
    from there, its ``content``.  The file table gets a row for every file,
    with its counts or the reason why it failed; a file that can't be
    decompressed or decoded contributes nothing.
    """
    tasks = wh.spark.sparkContext.defaultParallelism
    rows = files.repartition(tasks, "path").mapInPandas(decompress_files, FILE_LINES_DDL)
    with wh.staged(rows, "file_lines") as stored:
        lines, status = lines_of_readable_files(stored)
        texts = lines.filter(has_text(F.col("line"))).withColumn("line", strip_space(F.col("line")))
        return import_book_lines(wh, texts, index, ingested_at, job=job, batch=batch, files=status.drop("decoded"))


def merge_snapshot_loads(wh: Warehouse) -> int:
    """Merge the loads of finished book imports in the snapshot table."""
    done = wh.loads(FILES_DONE_TABLE)
    unfinished = {load for load in wh.loads(SNAPSHOTS_TABLE) - done if not load.startswith(MERGED)}
    return merge_loads(wh, SNAPSHOTS_TABLE, unfinished)


def file_results(outcomes: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Rows written, lines skipped and the reason of failure, per file."""
    reason = F.col("reject_reason")
    counted = outcomes.groupBy("file_path").agg(
        F.count_if(reason.isNull()).alias("rows_written"),
        F.count_if(reason != "failed_file").alias("lines_skipped"),
        F.max(F.when(reason == "failed_file", F.lit("a line holds a JSON value that is not an object"))).alias("failure"),
    )
    if files is None:
        return counted
    return files.join(counted, "file_path", "left").select(
        "file_path",
        F.coalesce("rows_written", F.lit(0).cast("bigint")).alias("rows_written"),
        F.coalesce("lines_skipped", F.lit(0).cast("bigint")).alias("lines_skipped"),
        F.coalesce("file_error", "failure").alias("failure"),
    )


def import_totals(results: DataFrame, file_paths: DataFrame) -> DataFrame:
    """Rows written, lines skipped, files done and files failed of an import.

    ``file_paths`` are those of all files read, repeated or not; files with
    only blank lines have no result and count as done.
    """
    totals = results.agg(
        F.coalesce(F.sum("rows_written"), F.lit(0)).cast("bigint").alias("rows_written"),
        F.coalesce(F.sum("lines_skipped"), F.lit(0)).cast("bigint").alias("lines_skipped"),
        F.count("failure").alias("files_failed"),
    )
    read = file_paths.agg(F.count_distinct("file_path").alias("_files"))
    # Both sides are a single row.
    return totals.join(F.broadcast(read)).select(
        "rows_written", "lines_skipped", (F.col("_files") - F.col("files_failed")).alias("files_done"), "files_failed"
    )


# -- dataset inputs --------------------------------------------------------------


def _raw_lines(spark: SparkSession, root: str) -> DataFrame:
    return load(spark, root, "book_lines")


def book_lines(spark: SparkSession, root: str, limit_files: int = 0) -> DataFrame:
    return scan_book_lines(_raw_lines(spark, root), BOOK_ROOT, limit_files)


def token_index(spark: SparkSession, root: str) -> DataFrame:
    return mk.market_token_index(load(spark, root, "market_versions"))


def stored_token_index(spark: SparkSession, root: str) -> DataFrame:
    """The token index written once to a fresh warehouse and read back, so a
    join to all book lines sees its stored size and broadcasts it."""
    return Warehouse.fresh(spark).lookup(token_index(spark, root), "token_index")


def _ok_lines(spark: SparkSession, root: str) -> DataFrame:
    return bk.parse_book_lines(book_lines(spark, root)).filter(F.col("status") == "ok")


def _valid_books(spark: SparkSession, root: str) -> DataFrame:
    return bk.valid_books(_ok_lines(spark, root))


def load_books(spark: SparkSession, root: str) -> Warehouse:
    wh = Warehouse.fresh(spark)
    import_books_by_group(wh, book_lines(spark, root), token_index(spark, root), F.lit(SNAPSHOT_CLOCK))
    return wh


def stored_snapshots(spark: SparkSession, root: str) -> DataFrame:
    wh = load_books(spark, root)
    return wh.read(SNAPSHOTS_TABLE).select(SNAPSHOT_COLUMNS)


# -- dataset entry points ------------------------------------------------------


def scan_book_files(spark: SparkSession, root: str) -> DataFrame:
    """Non-blank trimmed lines of every snapshot file under the book root."""
    return book_lines(spark, root)


def parse_book_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each line's status, envelope fields and price levels."""
    return bk.parse_book_lines(book_lines(spark, root))


def quarantine_bad_files(spark: SparkSession, root: str) -> DataFrame:
    """Per-file health of the snapshot files."""
    return bk.quarantine_bad_files(book_lines(spark, root))


def validate_book_envelope(spark: SparkSession, root: str) -> DataFrame:
    """Market, asset and timestamp checks of every parsed line."""
    return bk.validate_book_envelope(_ok_lines(spark, root))


def join_books_markets(spark: SparkSession, root: str) -> DataFrame:
    """Market lookup of every book with a valid envelope."""
    env = bk.validate_book_envelope(_ok_lines(spark, root)).filter(F.col("reject_reason").isNull())
    return bk.join_books_markets(env, stored_token_index(spark, root))


def parse_book_levels(spark: SparkSession, root: str) -> DataFrame:
    """Numeric levels of every parsed line with both sides non-empty."""
    ok = _ok_lines(spark, root).filter((F.size("bids") > 0) & (F.size("asks") > 0))
    return bk.parse_book_levels(ok)


def filter_valid_books(spark: SparkSession, root: str) -> DataFrame:
    """First book-content reject reason of every parsed line."""
    return bk.filter_valid_books(_ok_lines(spark, root))


def top_of_book(spark: SparkSession, root: str) -> DataFrame:
    """Best bid and ask of every valid book."""
    return _valid_books(spark, root).select("file_path", "line_no", "best_bid", "best_ask")


def mid_and_spread(spark: SparkSession, root: str) -> DataFrame:
    """Mid price and spread in basis points of every valid book."""
    return _valid_books(spark, root).select("file_path", "line_no", "mid_price", "spread_bps")


def book_depth(spark: SparkSession, root: str) -> DataFrame:
    """Notional within 5% of the mid on each side of every valid book."""
    return _valid_books(spark, root).select("file_path", "line_no", "depth_bid_5pct", "depth_ask_5pct")


def book_imbalance(spark: SparkSession, root: str) -> DataFrame:
    """Near-mid bid depth as a share of total near-mid depth."""
    return _valid_books(spark, root).select("file_path", "line_no", "imbalance")


def book_level_counts(spark: SparkSession, root: str) -> DataFrame:
    """Raw level counts on each side of every valid book."""
    return _valid_books(spark, root).select("file_path", "line_no", "bid_levels", "ask_levels")


def import_books(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots of one full import, read back from the snapshot table."""
    return stored_snapshots(spark, root)


def archived_files(files: DataFrame) -> DataFrame:
    """``path`` and ``content`` of the snapshot files directly in the archive."""
    wanted = files.filter(F.col("file_path").rlike(book_file_pattern(BOOK_ARCHIVE)))
    return wanted.select(F.col("file_path").alias("path"), "content")


def read_zst_book_files(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots imported straight from the archive's compressed files."""
    wh = Warehouse.fresh(spark)
    import_book_files(wh, archived_files(load(spark, root, "book_files")), token_index(spark, root), F.lit(SNAPSHOT_CLOCK))
    return wh.read(SNAPSHOTS_TABLE).select(SNAPSHOT_COLUMNS)


def write_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """The snapshot table read back, with its ``yyyymm`` partition value."""
    wh = load_books(spark, root)
    return wh.read(SNAPSHOTS_TABLE).select(*SNAPSHOT_COLUMNS, MONTH)


def book_rejects(spark: SparkSession, root: str) -> DataFrame:
    """The quarantine of refused lines with their first reason."""
    wh = load_books(spark, root)
    return wh.read(BOOK_REJECTS_TABLE).select("file_path", "line_no", "reject_reason")


def book_import_audit(spark: SparkSession, root: str) -> DataFrame:
    """Outcome counts of every non-blank line of one import."""
    labelled = bk.label_books(book_lines(spark, root), stored_token_index(spark, root))
    labelled = bk.discard_failed_files(Warehouse.fresh(spark).lookup(labelled, "book_outcomes"))
    outcome = F.coalesce(F.col("reject_reason"), F.lit("accepted"))
    return outcome_counts(labelled.select(outcome.alias("o")), "o", BOOK_OUTCOMES, "line_count")


def ingest_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows written, lines skipped, files done and files failed."""
    wh = load_books(spark, root)
    raw = _raw_lines(spark, root)
    files = raw.filter(F.col("file_path").rlike(book_file_pattern(BOOK_ROOT)))
    return import_totals(wh.read(FILES_DONE_TABLE), files)


def snapshots_in_range(spark: SparkSession, root: str) -> DataFrame:
    """Stored snapshots in [2025-01-31 18:00, 2025-02-01 06:00), month-pruned."""
    wh = load_books(spark, root)
    start = datetime(2025, 1, 31, 18, tzinfo=timezone.utc)
    end = datetime(2025, 2, 1, 6, tzinfo=timezone.utc)
    return wh.read_range(SNAPSHOTS_TABLE, start, end).select(SNAPSHOT_COLUMNS)


def sample_book_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Last snapshot per token per 30-second window."""
    return sampling.sample_book_snapshots(stored_snapshots(spark, root), "30 seconds")


def asof_join_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Each wanted instant with the latest snapshot at or before it."""
    epochs = load(spark, root, "market_epochs").select("condition_id", "asset_id", "epoch_start")
    out = asof_ops.asof_join_snapshots(epochs, stored_snapshots(spark, root))
    return out
