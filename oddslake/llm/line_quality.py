"""Quality rules: repetition within a document, and lines that many
documents of a host repeat.

The cross-document rule hashes every normalised line (lower case, digits as
0, white space as one space) and counts, per host, the distinct documents
that hold it.  Documents with the same set of lines are copies of one page and
count once.  Lines over the limit count as boilerplate; a document that is left
with too few words without them is depleted.

Copies of an article that differ in a line or two look like pages under one
menu.  So that no text is lost altogether, the first of the depleted documents
that share their rarest boilerplate line stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddslake.functions.joins import estimated_bytes, small_side
from oddslake.llm.tables import RunTables, documents, join_groups
from oddslake.llm.words import LOWER, Block, blocks, mixed, range_hashes, windows

# A line is boilerplate in this share of a host's documents, and in this
# number of them at least.
HOST_SHARE = 0.05
HOST_DOCUMENTS = 20
# Least share of words that a document keeps without its boilerplate.
KEPT_WORDS = 0.3

NORMAL = LOWER.copy()
NORMAL[ord("0") : ord("9") + 1] = ord("0")
SYMBOL = np.zeros(256, bool)
SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
LINES = "array<struct<line:long,words:long>>"
# Largest list of boilerplate lines that is sent to every executor.
BROADCAST_BYTES = 32 << 20


def per_text(block: Block, text: np.ndarray, amount: np.ndarray | None = None) -> np.ndarray:
    """Sum ``amount`` (or count rows) by the text numbers in ``text``."""
    return np.bincount(text, amount, minlength=len(block.first) - 1).astype(np.int64)


def repeat_words(block: Block, hashes: np.ndarray, size: int = 3) -> np.ndarray:
    """Words of each text that stand in a window found twice or more in it."""
    text = block.text_of_words()
    salted = windows(hashes, size) + mixed(text[: max(0, len(text) - size + 1)].astype(np.uint64) + np.uint64(1))
    whole = text[: len(salted)] == text[size - 1 :][: len(salted)]
    at = np.flatnonzero(whole)
    _, kind, times = np.unique(salted[at], return_inverse=True, return_counts=True)
    covered = np.zeros(len(hashes), bool)
    for k in range(size):
        covered[at[times[kind] > 1] + k] = True
    return per_text(block, text[covered])


def lines_of(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lines with a word: start, end and text number, as bytes' positions."""
    stops = np.union1d(np.flatnonzero(block.data == 10), block.bounds[1:])
    # Between two stops lies one line; keep those in which a word starts.
    begins = np.concatenate(([0], stops[:-1]))
    held = np.searchsorted(block.starts, stops) > np.searchsorted(block.starts, begins)
    begins, stops = begins[held], stops[held]
    text = np.searchsorted(block.bounds, block.starts[np.searchsorted(block.starts, begins)], "right") - 1
    begins = np.maximum(begins, block.bounds[text])
    begins = begins + (block.data[begins] == 10)
    return begins, stops, text


def measure_block(block: Block) -> tuple[list[np.ndarray], np.ndarray, list[list[dict]]]:
    """The counts of each text, a hash of its set of normalised lines, and
    these lines."""
    hashes = block.word_hashes()
    text = block.text_of_words()
    chars = np.concatenate(([0], np.cumsum((block.data & 0xC0) != 0x80)))
    signs = np.concatenate(([0], np.cumsum(SYMBOL[block.data])))
    begins, stops, owner = lines_of(block)

    exact = range_hashes(block.data.astype(np.uint64) + np.uint64(1), begins, stops) + mixed(owner.astype(np.uint64) + np.uint64(7))
    repeated = np.ones(len(exact), bool)
    repeated[np.unique(exact, return_index=True)[1]] = False
    counts = [
        np.diff(block.first),
        per_text(block, text, chars[block.ends] - chars[block.starts]),
        signs[block.bounds[1:]] - signs[block.bounds[:-1]],
        per_text(block, owner[repeated]),
        repeat_words(block, hashes),
    ]

    low, high = np.searchsorted(block.starts, begins), np.searchsorted(block.starts, stops)
    normal = range_hashes(block.word_hashes(NORMAL), low, high)
    size = high - low
    border = np.searchsorted(owner, np.arange(len(block.first)))
    lines, page = [], np.zeros(len(block.first) - 1, np.uint64)
    for i in range(len(block.first) - 1):
        a, b = border[i], border[i + 1]
        line, kind = np.unique(normal[a:b], return_inverse=True)
        words = np.bincount(kind, size[a:b], len(line)).astype(np.int64)
        page[i] = mixed(line).sum(dtype=np.uint64)
        lines.append([{"line": h, "words": w} for h, w in zip(line.view(np.int64).tolist(), words.tolist())])
    return counts, page.view(np.int64), lines


def measure(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, host, the counts, page (a hash of its set
    of lines), and its lines."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("line", pa.int64()), ("words", pa.int64())]))
        for batch in batches:
            for block in blocks(batch.column(2)):
                counts, page, lines = measure_block(block)
                ids, host = (batch.column(k)[block.rows] for k in (0, 1))
                yield pa.RecordBatch.from_arrays(
                    [ids, host, *map(pa.array, counts), pa.array(page), pa.array(lines, kind)], ["doc_id", "host", *COUNTS, "page", "lines"]
                )

    schema = "doc_id long, host string, " + ", ".join(f"{c} long" for c in COUNTS) + f", page long, lines {LINES}"
    return docs.select("doc_id", F.coalesce("source", F.lit("")).alias("host"), "text").mapInArrow(run, schema)


def boilerplate_of(lines: DataFrame, common: DataFrame) -> DataFrame:
    """The boilerplate among the lines, with the number of its documents."""
    if estimated_bytes(common) <= BROADCAST_BYTES:
        return lines.join(F.broadcast(common), ["host", "line"])
    return join_groups(lines, common, ["host", "line"], "documents")


def judge(docs: DataFrame, host_share: float = HOST_SHARE, host_documents: int = HOST_DOCUMENTS) -> DataFrame:
    """One row per document: doc_id, the counts, base_failed, kept,
    boilerplate_words.

    A document fails at once with fewer than 50 words or with more than half
    of them in repeated three-word windows.  Null texts have no words; a null
    source is a host of its own, together with the empty one.  Rows that stand
    in the table several times each get the result they would get alone.
    """
    tables = RunTables(docs.sparkSession)
    # Rows are told apart by a number that is fixed once the table is stored.
    measured = tables.save(measure(docs).withColumn("row", F.monotonically_increasing_id()), "measured")
    lines = measured.select("doc_id", "row", "host", "page", F.inline("lines"))
    held = lines.select("host", "line", "page").distinct().groupBy("host", "line").agg(F.count("*").alias("documents"))
    hosts = tables.save(measured.select("host", "page").distinct().groupBy("host").agg(F.count("*").alias("host_documents")), "hosts")
    frequent = held.where(F.col("documents") >= host_documents).join(small_side(hosts, BROADCAST_BYTES), "host")
    common = tables.save(frequent.where(F.col("documents") > host_share * F.col("host_documents")).drop("host_documents"), "common")
    removed = boilerplate_of(lines, common).groupBy("row").agg(
        F.sum("words").alias("boilerplate_words"), F.min(F.struct("documents", "line")).alias("rarest")
    )
    n = F.col("n_words")
    failed = (n < 50) | (100 * F.col("n_repeat_words") > 50 * n)
    gone = F.coalesce("boilerplate_words", F.lit(0))
    judged = measured.drop("lines", "page").join(removed, "row", "left").select(
        "row", "doc_id", "host", *COUNTS, "rarest", failed.alias("base_failed"), gone.alias("boilerplate_words"), (~failed & (n - gone >= KEPT_WORDS * n)).alias("rich")
    )
    judged = tables.save(judged, "judged")
    first = judged.where("not base_failed and not rich").groupBy("host", "rarest").agg(F.min("doc_id").alias("doc_id"))
    first = first.select("doc_id").distinct().withColumn("first", F.lit(True))
    # A null id is compared with nothing.
    return judged.join(first, "doc_id", "left").select(
        "doc_id", *COUNTS, "base_failed", (F.col("rich") | (~F.col("base_failed") & F.col("first").isNotNull())).alias("kept"), "boilerplate_words"
    )


def drop_rejected(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their columns unchanged.

    Rows without an id are left out; rows that share one share its verdict.
    """
    return docs.join(judge(docs).where("kept").select("doc_id"), "doc_id", "left_semi").select(docs.columns)


def line_quality(spark: SparkSession, root: str) -> DataFrame:
    """Judge all documents by the quality rules."""
    return judge(documents(spark, root))
