"""Removing passages that repeat across the corpus.

A window is a run of ``WINDOW`` words.  Every word that lies in a window whose
words also start earlier (in a document with a smaller id, or earlier in the
same one) is removed.

Windows are counted in buckets.  A window's minimiser is the least hash of its
word pairs, and it decides the bucket, so equal windows meet.  Neighbouring
windows mostly share their minimiser and travel as one packed string (a
super-k-mer) instead of twenty words each.  Strings that repeat within a task's
block are sent once, which keeps buckets of very common passages small.  In the
bucket, sorting brings equal windows together, the earliest first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddslake.llm.tables import RunTables, documents
from oddslake.llm.words import Block, blocks, mixed, range_hashes, windows

WINDOW = 20
# Packed text per bucket, on average; a task sorts one bucket at a time.
BUCKET_BYTES = 32 << 20
# Packed strings take about this many times the text they come from.
OVERLAP = 3

RUNS = "doc_id long, start int, count int"


def least_of(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[: len(values) - (width - span)], values[width - span :])


def packed_words(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """The block's words, each followed by one space, and where each starts."""
    sizes = block.ends - block.starts
    at = np.concatenate(([0], np.cumsum(sizes + 1)))
    packed = np.full(at[-1], 32, np.uint8)
    word = np.repeat(np.arange(len(sizes)), sizes)
    inside = np.arange(len(word)) - (at[:-1] - np.arange(len(sizes)))[word]
    packed[at[:-1][word] + inside] = block.data[block.starts[word] + inside]
    return packed, at


def strings_of(block: Block, ids: np.ndarray, buckets: int) -> Iterator[tuple[int, int, bytes, bytes | None]]:
    """Packed strings by bucket: bucket, number of strings, (doc_id, start,
    count) of each, text.  Strings that repeat one of the block are known to be
    repeats and come without text."""
    text = block.text_of_words()
    n = len(text) - WINDOW + 1
    if n <= 0:
        return
    key = least_of(windows(block.word_hashes(), 2), WINDOW - 1)
    whole = text[:n] == text[WINDOW - 1 :]
    new = whole.copy()
    new[1:] &= ~whole[:-1] | (key[1:] != key[:-1]) | (text[1:n] != text[: n - 1])
    first = np.flatnonzero(new)
    stop = np.flatnonzero(whole & np.append(new[1:] | ~whole[1:], True)) + 1
    if not len(first):
        return
    packed, at = packed_words(block)
    begin, end = at[first], at[stop + WINDOW - 1]
    owner = text[first]
    doc, start, count = ids[owner], (first - block.first[owner]).astype(np.int32), (stop - first).astype(np.int32)
    bucket = (mixed(key[first]) % np.uint64(buckets)).astype(np.int64)

    order = np.lexsort((start, doc))
    content = range_hashes(packed.astype(np.uint64) + np.uint64(1), begin, end)[order]
    _, earliest = np.unique(content, return_index=True)
    sent = np.zeros(len(first), bool)
    sent[order[earliest]] = True
    # A row that stands in the table twice does not repeat itself.
    same_place = np.zeros(len(first), bool)
    same_place[order[1:]] = (np.diff(doc[order]) == 0) & (np.diff(start[order]) == 0) & (content[1:] == content[:-1])
    known = np.flatnonzero(~sent & ~same_place)
    if len(known):
        yield int(bucket[known[0]]), len(known), doc[known].tobytes() + start[known].tobytes() + count[known].tobytes(), None
    rows = np.flatnonzero(sent)
    rows = rows[np.argsort(bucket[rows], kind="stable")]
    cuts = np.flatnonzero(np.diff(bucket[rows], prepend=-1))
    view = packed.tobytes()
    for part in np.split(rows, cuts[1:]):
        joined = b"".join([view[a:b] for a, b in zip(begin[part].tolist(), end[part].tolist())])
        places = doc[part].tobytes() + start[part].tobytes() + count[part].tobytes()
        yield int(bucket[part[0]]), len(part), places, joined


def unpack(n: int, places: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    return np.frombuffer(places, np.int64, n), np.frombuffer(places, np.int32, n, 8 * n), np.frombuffer(places, np.int32, n, 12 * n)


def string_windows(n: int, places: bytes, text: bytes) -> tuple[np.ndarray, ...]:
    """Every window of packed strings: doc_id, start, and two hashes."""
    doc, start, count = unpack(n, places)
    data = np.frombuffer(text, np.uint8)
    ends = np.flatnonzero(data == 32)
    words = range_hashes(data.astype(np.uint64) + np.uint64(1), np.concatenate(([0], ends[:-1] + 1)), ends)
    string = np.repeat(np.arange(n), count)
    inside = np.arange(len(string)) - np.repeat(np.cumsum(count) - count, count)
    at = np.arange(len(string)) + string * (WINDOW - 1)
    return doc[string], start[string] + inside, range_hashes(words, at, at + WINDOW), range_hashes(mixed(words), at, at + WINDOW)


def repeats_in(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows that also start earlier: doc_id, start, count."""
    doc, start, one, two = map(np.concatenate, zip(*parts))
    order = np.lexsort((start, doc, two, one))
    later = np.zeros(len(doc), bool)
    later[order[1:]] = (one[order[1:]] == one[order[:-1]]) & (two[order[1:]] == two[order[:-1]])
    later[order[1:]] &= (np.diff(doc[order]) != 0) | (np.diff(start[order]) != 0)
    at = np.flatnonzero(later)
    if not len(at):
        return doc[:0], start[:0], start[:0]
    cut = np.flatnonzero(np.concatenate(([True], (np.diff(at) != 1) | (np.diff(doc[at]) != 0) | (np.diff(start[at]) != 1))))
    return doc[at[cut]], start[at[cut]], np.diff(np.append(cut, len(at)))


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Runs of repeated windows: doc_id, start (word, from 0), count."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + OVERLAP * size // BUCKET_BYTES

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for block in blocks(batch.column(1)):
                rows = list(strings_of(block, ids[block.rows], buckets))
                if rows:
                    bucket, n, places, text = zip(*rows)
                    size = [len(t) if t else None for t in text]
                    text = [pa.compress(t, "zstd", asbytes=True) if t else None for t in text]
                    places = [pa.compress(p, "zstd", asbytes=True) for p in places]
                    kinds = (pa.int64(), pa.int32(), pa.binary(), pa.int64(), pa.binary())
                    yield pa.RecordBatch.from_arrays([*map(pa.array, (bucket, n, places, size, text), kinds)], ["bucket", "n", "places", "size", "text"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batch_of = lambda doc, start, n: pa.RecordBatch.from_arrays(
            [pa.array(doc, pa.int64()), pa.array(start.astype(np.int32)), pa.array(n.astype(np.int32))], ["doc_id", "start", "count"]
        )
        now, parts = None, []
        for batch in batches:
            for bucket, n, places, size, text in zip(*(batch.column(k) for k in range(5))):
                if bucket.as_py() != now and parts:
                    yield batch_of(*repeats_in(parts))
                    parts = []
                now, n = bucket.as_py(), n.as_py()
                places = pa.decompress(places.as_py(), 16 * n, "zstd", asbytes=True)
                if text.is_valid:
                    parts.append(string_windows(n, places, pa.decompress(text.as_py(), size.as_py(), "zstd", asbytes=True)))
                else:
                    yield batch_of(*unpack(n, places))
        if parts:
            yield batch_of(*repeats_in(parts))

    packed = docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(pack, "bucket long, n int, places binary, size long, text binary")
    return packed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(count, RUNS)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed, kept_text (the words
    that stay, joined by one space).

    Windows are judged on the texts as given, not on what is left of them.
    Texts of fewer than ``WINDOW`` words, null ones included, lose nothing.
    A row without an id has no place in the order: it loses nothing, and no
    other loses anything to it.  A row that stands in the table twice counts as
    one document.  Different texts should have different ids: under a shared
    one, each also loses the words at the other's repeated places.
    """
    runs = RunTables(docs.sparkSession).save(repeated_runs(docs), "runs")
    runs = runs.groupBy("doc_id").agg(F.collect_list("start").alias("starts"), F.collect_list("count").alias("counts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column(1)):
                total, removed, kept = [], [], []
                packed, at = packed_words(block)
                for i, row in enumerate(range(block.rows.start, block.rows.stop)):
                    a, b = int(block.first[i]), int(block.first[i + 1])
                    gone = np.zeros(b - a, bool)
                    if batch.column(2)[row].is_valid:
                        edge = np.zeros(b - a + 1, np.int64)
                        starts, counts = (batch.column(k)[row].values.to_numpy() for k in (2, 3))
                        np.add.at(edge, np.minimum(starts, b - a), 1)
                        np.add.at(edge, np.minimum(starts + counts + WINDOW - 1, b - a), -1)
                        gone = np.cumsum(edge[:-1]) > 0
                    total.append(b - a)
                    removed.append(int(gone.sum()))
                    stays = np.repeat(~gone, np.diff(at[a : b + 1]))
                    kept.append(packed[at[a] : at[b]][stays].tobytes()[:-1].decode())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[block.rows], pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                    ["doc_id", "n_words", "n_removed", "kept_text"],
                )

    joined = docs.select("doc_id", "text").join(runs, "doc_id", "left").select("doc_id", "text", "starts", "counts")
    return joined.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept_text string")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Remove repeated passages from all documents; digests of what stays."""
    return remove_repeats(documents(spark, root)).select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
