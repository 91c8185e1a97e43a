"""Order-book lines to snapshot metrics.

Each line is checked in a fixed order and labelled with the first failing
check; accepted lines become one metrics row each:

1. ``failed_file``   the line's file holds a line that is valid JSON but not
                      an object, which discards the whole file;
2. ``bad_json``      the line is not valid JSON;
3. ``missing_field`` market, asset_id or timestamp missing or empty;
4. ``unknown_market`` market absent from the token index;
5. ``empty_side``    bids or asks missing or empty;
6. ``bad_level``     a price or size that is not a finite decimal text;
7. ``bad_top``       best bid or ask not positive, or ask <= bid;
8. ``bad_timestamp`` not integer epoch milliseconds in years 1 to 9999.

Metrics stay in the traded token's frame; a NO book keeps its own prices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from oddslake.functions import books as bf
from oddslake.functions.joins import small_side
from oddslake.functions.time import epoch_millis_text
from oddslake.operators.policy import first_reason
from oddslake.schemas import SNAPSHOT_COLUMNS

LEVELS = "array<struct<price:string,size:string>>"

BOOK_REASONS = (
    "failed_file", "bad_json", "missing_field", "unknown_market",
    "empty_side", "bad_level", "bad_top", "bad_timestamp",
)

METRIC_COLUMNS = [
    "best_bid", "best_ask", "mid_price", "spread_bps", "depth_bid_5pct",
    "depth_ask_5pct", "imbalance", "bid_levels", "ask_levels",
]


def _json(line: Column) -> Column:
    """The line as first item of a JSON array that ends in a marker.

    The parser ignores text after a complete value.  Inside the array such
    text is an error, or it takes the marker's place.  The marker is the
    line's own hash, which no line can hold by chance.
    """
    return F.try_parse_json(F.concat(F.lit("["), line, F.lit(","), F.xxhash64(line).cast("string"), F.lit("]")))


def _one_value(wrapped: Column, line: Column) -> Column:
    """Whether the wrapped line is exactly one JSON value."""
    return F.coalesce(F.try_variant_get(wrapped, "$[1]", "bigint") == F.xxhash64(line), F.lit(False))


def parse_book_lines(lines: DataFrame) -> DataFrame:
    """Parse each line once into its envelope fields and price levels.

    ``status`` is ``bad_json`` for text that is not JSON, ``not_object`` for
    JSON that is not an object, else ``ok``.  For ``ok`` rows: ``market``,
    ``asset_id``, ``ts_text`` (the timestamp as text; a number by its
    digits), and the ``bids`` / ``asks`` lists of (price, size) texts.
    """
    v = _json(F.col("line"))
    parsed = lines.select("file_path", "line_no", "line", v.alias("_v"))
    status = (
        F.when(~_one_value(F.col("_v"), F.col("line")), F.lit("bad_json"))
        .when(F.col("line").startswith("{"), F.lit("ok"))
        .otherwise(F.lit("not_object"))
    )
    ok = status == F.lit("ok")

    def field(path: str, kind: str) -> Column:
        return F.when(ok, F.try_variant_get(F.col("_v"), path.replace("$", "$[0]"), kind))

    # A JSON number with a fraction is held as a DECIMAL even when the
    # fraction is zero; keep its fractional form so that it is not taken
    # for an integer.  Integers beyond 18 digits are DECIMALs too.
    ts_value = F.try_variant_get(F.col("_v"), "$[0].timestamp", "variant")
    ts_plain = F.try_variant_get(F.col("_v"), "$[0].timestamp", "string")
    fractional = F.schema_of_variant(ts_value).startswith("DECIMAL") & ~ts_plain.contains(".") & (F.length(ts_plain) <= 18)
    ts_text = F.when(ok, F.when(fractional, F.concat(ts_plain, F.lit(".0"))).otherwise(ts_plain))
    row = F.struct(
        F.col("file_path"),
        F.col("line_no"),
        status.alias("status"),
        field("$.market", "string").alias("market"),
        field("$.asset_id", "string").alias("asset_id"),
        ts_text.alias("ts_text"),
        field("$.bids", LEVELS).alias("bids"),
        field("$.asks", LEVELS).alias("asks"),
    )
    # The fields leave through a generator (one struct per line).  A filter
    # on them then runs above the parse; through a plain projection the
    # optimizer would rewrite it into the parse expressions themselves and
    # parse every line once more per filter.
    return parsed.select(F.inline(F.array(row)))


def quarantine_bad_files(lines: DataFrame) -> DataFrame:
    """Per-file health: ``file_path, status, line_count, first_bad_line``.

    A file fails when any of its lines is valid JSON but not an object; its
    ``first_bad_line`` is the smallest such line number.  Lines that are not
    JSON at all do not fail a file.  One partial aggregation per file.
    """
    flagged = lines.select(
        "file_path",
        "line_no",
        F.when(
            ~F.col("line").startswith("{") & _one_value(_json(F.col("line")), F.col("line")), F.col("line_no")
        ).alias("_bad"),
    )
    per_file = flagged.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("line_count"), F.min("_bad").alias("first_bad_line")
    )
    return per_file.select(
        "file_path",
        F.when(F.col("first_bad_line").isNotNull(), F.lit("failed")).otherwise(F.lit("ok")).alias("status"),
        "line_count",
        "first_bad_line",
    )


def envelope_reason(parsed: DataFrame) -> Column:
    """``missing_field`` or ``bad_timestamp`` of an ``ok`` line, else null."""
    missing = (
        F.coalesce(F.col("market"), F.lit("")) == F.lit("")
    ) | (F.coalesce(F.col("asset_id"), F.lit("")) == F.lit("")) | (
        F.coalesce(F.col("ts_text"), F.lit("")) == F.lit("")
    )
    return first_reason((missing, "missing_field"), (epoch_millis_text(F.col("ts_text")).isNull(), "bad_timestamp"))


def validate_book_envelope(parsed_ok: DataFrame) -> DataFrame:
    """Check market, asset and timestamp; parse epoch milliseconds (UTC)."""
    reason = envelope_reason(parsed_ok)
    return parsed_ok.select(
        "file_path",
        "line_no",
        "market",
        "asset_id",
        F.when(reason.isNull(), epoch_millis_text(F.col("ts_text"))).alias("timestamp"),
        reason.alias("reject_reason"),
    )


def _with_numeric_levels(parsed: DataFrame) -> DataFrame:
    """Add ``_bp, _bs, _ap, _as`` (levels as doubles) and ``_readable``
    (every level readable), each computed once per row."""
    out = parsed.withColumns(
        {
            "_bp": bf.prices(F.col("bids")),
            "_bs": bf.sizes(F.col("bids")),
            "_ap": bf.prices(F.col("asks")),
            "_as": bf.sizes(F.col("asks")),
            "_readable": bf.levels_readable(F.col("bids")) & bf.levels_readable(F.col("asks")),
        }
    )
    return out


def parse_book_levels(parsed: DataFrame) -> DataFrame:
    """Levels as doubles in line order; all four lists null unless readable."""
    levels = _with_numeric_levels(parsed)
    ok = F.col("_readable")
    return levels.select(
        "file_path",
        "line_no",
        F.when(ok, F.col("_bp")).alias("bid_prices"),
        F.when(ok, F.col("_bs")).alias("bid_sizes"),
        F.when(ok, F.col("_ap")).alias("ask_prices"),
        F.when(ok, F.col("_as")).alias("ask_sizes"),
        ok.alias("levels_ok"),
    )


def with_book_metrics(parsed: DataFrame, depth_pct: float = bf.DEPTH_PCT) -> DataFrame:
    """Add ``book_reason`` (empty_side, bad_level, bad_top) and, for books that
    pass, the nine metric columns; computed inside each row."""
    empty = F.coalesce(F.size("bids"), F.lit(0)) <= 0
    empty = empty | (F.coalesce(F.size("asks"), F.lit(0)) <= 0)
    out = _with_numeric_levels(parsed)
    readable = F.when(~empty, F.col("_readable"))
    out = out.withColumns(
        {
            "best_bid": F.when(readable, bf.best_bid(F.col("_bp"))),
            "best_ask": F.when(readable, bf.best_ask(F.col("_ap"))),
        }
    )
    bad_top = (F.col("best_bid") <= 0) | (F.col("best_ask") <= 0) | (F.col("best_ask") <= F.col("best_bid"))
    reason = first_reason(
        (empty, "empty_side"),
        (~F.coalesce(readable, F.lit(False)), "bad_level"),
        (F.coalesce(bad_top, F.lit(True)), "bad_top"),
    )
    out = out.withColumn("book_reason", reason)
    good = F.col("book_reason").isNull()
    out = out.withColumn("mid_price", F.when(good, bf.mid_price(F.col("best_bid"), F.col("best_ask"))))
    out = out.withColumns(
        {
            "spread_bps": bf.spread_bps(F.col("best_bid"), F.col("best_ask"), F.col("mid_price")),
            "depth_bid_5pct": F.when(good, bf.bid_depth(F.col("_bp"), F.col("_bs"), F.col("mid_price"), depth_pct)),
            "depth_ask_5pct": F.when(good, bf.ask_depth(F.col("_ap"), F.col("_as"), F.col("mid_price"), depth_pct)),
            "bid_levels": bf.level_count(F.col("bids")),
            "ask_levels": bf.level_count(F.col("asks")),
        }
    )
    out = out.withColumn("imbalance", F.when(good, bf.imbalance(F.col("depth_bid_5pct"), F.col("depth_ask_5pct"))))
    out = out.withColumns(
        {
            "best_bid": F.when(good, F.col("best_bid")),
            "best_ask": F.when(good, F.col("best_ask")),
        }
    )
    return out.drop("_bp", "_bs", "_ap", "_as", "_readable")


def book_passes() -> Column:
    """True for a book with both sides non-empty, every level readable and
    ``0 < best_bid < best_ask``; the complement of ``book_reason``.

    Stated directly on the levels so that a filter on valid books stays a
    small expression below the metric projection, rather than a copy of the
    whole reason chain pushed under it.
    """
    nonempty = (F.size("bids") > 0) & (F.size("asks") > 0)
    readable = bf.levels_readable(F.col("bids")) & bf.levels_readable(F.col("asks"))
    bid = bf.best_bid(bf.prices(F.col("bids")))
    ask = bf.best_ask(bf.prices(F.col("asks")))
    return F.coalesce(nonempty & readable & (bid > 0) & (ask > 0) & (ask > bid), F.lit(False))


def valid_books(parsed_ok: DataFrame, depth_pct: float = bf.DEPTH_PCT) -> DataFrame:
    """Books that pass every content check, with their metrics."""
    return with_book_metrics(parsed_ok.filter(book_passes()), depth_pct)


def filter_valid_books(parsed_ok: DataFrame) -> DataFrame:
    """Per ``ok`` line: the first of ``empty_side``, ``bad_level``, ``bad_top``."""
    return with_book_metrics(parsed_ok).select("file_path", "line_no", F.col("book_reason").alias("reject_reason"))


def join_books_markets(envelopes: DataFrame, index: DataFrame) -> DataFrame:
    """Look up each book's market; ``is_yes`` is null for unknown markets and
    false for an asset matching neither token."""
    side = small_side(index.select(F.col("condition_id").alias("_cid"), "yes_token"))
    joined = envelopes.join(side, F.col("market") == F.col("_cid"), "left")
    known = F.col("_cid").isNotNull()
    return joined.select(
        "file_path",
        "line_no",
        "market",
        "asset_id",
        known.alias("known"),
        F.when(known, F.coalesce(F.col("asset_id") == F.col("yes_token"), F.lit(False))).alias("is_yes"),
    )


def label_books(lines: DataFrame, index: DataFrame, depth_pct: float = bf.DEPTH_PCT) -> DataFrame:
    """Every line with its first reject reason, and metrics when accepted.

    ``status`` is kept for :func:`discard_failed_files`, which finds the
    files to discard whole among the labelled lines.
    """
    parsed = parse_book_lines(lines)
    side = small_side(index.select(F.col("condition_id").alias("_cid"), "yes_token"))
    parsed = parsed.join(side, F.col("market") == F.col("_cid"), "left")
    parsed = with_book_metrics(parsed, depth_pct)
    ok = F.col("status") == F.lit("ok")
    env = envelope_reason(parsed)
    reason = first_reason(
        (~ok, "bad_json"),
        (env == F.lit("missing_field"), "missing_field"),
        (F.col("_cid").isNull(), "unknown_market"),
        (F.col("book_reason").isNotNull(), "book"),
        (env == F.lit("bad_timestamp"), "bad_timestamp"),
    )
    reason = F.when(reason == F.lit("book"), F.col("book_reason")).otherwise(reason)
    return parsed.select(
        "file_path",
        "line_no",
        "status",
        F.col("market").alias("condition_id"),
        "asset_id",
        F.coalesce(F.col("asset_id") == F.col("yes_token"), F.lit(False)).alias("is_yes"),
        *METRIC_COLUMNS,
        epoch_millis_text(F.col("ts_text")).alias("timestamp"),
        reason.alias("reject_reason"),
    )


def discard_failed_files(labelled: DataFrame) -> DataFrame:
    """Labelled lines, with all lines of files that hold a JSON value other
    than an object rejected as ``failed_file``.

    Reads its input twice; store the labelled lines first.
    """
    failed = labelled.filter(F.col("status") == "not_object").select(F.col("file_path").alias("_failed")).distinct()
    marked = labelled.join(small_side(failed), F.col("file_path") == F.col("_failed"), "left")
    reason = F.when(F.col("_failed").isNotNull(), F.lit("failed_file")).otherwise(F.col("reject_reason"))
    return marked.withColumn("reject_reason", reason).drop("_failed", "status")


def snapshot_rows(labelled: DataFrame, ingested_at: Column) -> DataFrame:
    """Accepted labelled lines as stored snapshots."""
    accepted = labelled.filter(F.col("reject_reason").isNull())
    return accepted.withColumn("ingested_at", ingested_at.cast("timestamp")).select(SNAPSHOT_COLUMNS)


def book_rejects(labelled: DataFrame) -> DataFrame:
    return labelled.filter(F.col("reject_reason").isNotNull()).select("file_path", "line_no", "reject_reason")
