"""Order-book snapshot lines.

Snapshot files are ``<root>/<name>.jsonl.zst``: zstd-compressed text with one
JSON snapshot per line.  Two readers produce the same line table
``(file_path, line_no, line)``:

* :func:`scan_book_lines` selects the lines of the files under a root from
  an already materialized line table, optionally only the first N files;
* :func:`decompress_files` decompresses the files themselves, numbering lines
  and reporting, per file, a codec or text-encoding failure.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddslake.functions.joins import small_side
from oddslake.functions.text import has_text, strip_space

BOOK_SUFFIX = ".jsonl.zst"

LINES_DDL = "file_path string, line_no bigint, line string"
BINARY_FILE_DDL = "path string, modificationTime timestamp, length bigint, content binary"
FILE_LINES_DDL = "file_path string, line_no bigint, line string, file_error string"


def book_file_pattern(root: str) -> str:
    """Regex of a snapshot file directly under ``root``."""
    return "^" + re.escape(root) + r"[^/]*" + re.escape(BOOK_SUFFIX) + "$"


def first_files(paths: DataFrame, limit_files: int) -> DataFrame:
    """The first ``limit_files`` distinct paths in code-point order."""
    return paths.select("file_path").distinct().orderBy("file_path").limit(int(limit_files))


def scan_book_lines(lines: DataFrame, root: str = "orderbook/", limit_files: int = 0) -> DataFrame:
    """Non-blank lines of the snapshot files directly under ``root``.

    Files whose name does not end in ``.jsonl.zst`` (such as partial
    uploads) and files in sub-folders are ignored.  With ``limit_files > 0``
    only that many files are read, the first in path order.  Each kept line
    is returned trimmed of leading and trailing white space.
    """
    picked = lines.filter(F.col("file_path").rlike(book_file_pattern(root)))
    if limit_files and limit_files > 0:
        chosen = first_files(picked, limit_files)
        picked = picked.join(small_side(chosen), "file_path", "left_semi")
    # Blank lines are found on the raw text, so the filter reaches the scan
    # without a second trim of every line.
    picked = picked.filter(has_text(F.col("line")))
    return picked.select("file_path", "line_no", strip_space(F.col("line")).alias("line"))


def _local_or_uri(path: str) -> str:
    if path.startswith("file:"):
        stripped = path[len("file:"):]
        while stripped.startswith("//"):
            stripped = stripped[1:]
        return stripped
    return path


def decompressed(raw) -> Iterator[bytes]:
    """The content of a zstd file, piece by piece.

    All frames are read.  Raises an error when the last one is cut short, when
    other bytes follow it, and when there is none.
    """
    import zstandard

    frame = None
    while block := raw.read(1 << 16):
        while block:
            if frame is None or frame.eof:
                frame = zstandard.ZstdDecompressor().decompressobj()
            yield frame.decompress(block)
            block = frame.unused_data if frame.eof else b""
    if frame is None or not frame.eof:
        raise EOFError("the file ends before its zstd frame does")


def decompress_files(batches):
    """Stream-decompress each listed file; yields line rows, then one status
    row per file whose ``file_error`` names a codec or encoding failure.

    A file is given by its ``content`` or, without that column, its ``path``.
    """
    import codecs
    import io

    import pandas as pd
    import pyarrow.fs as pafs

    chunk_rows = 8192

    def opened(path: str, content: bytes | None):
        if content is not None:
            return io.BytesIO(content)
        target = _local_or_uri(path)
        fs, inner = pafs.FileSystem.from_uri(target) if "://" in target else (pafs.LocalFileSystem(), target)
        return fs.open_input_stream(inner, compression=None)

    def rows_of(path: str, content: bytes | None):
        decoder = codecs.getincrementaldecoder("utf-8")("strict")
        line_no = 0
        pending = ""
        with opened(path, content) as raw:
            for block in decompressed(raw):
                pending += decoder.decode(block)
                parts = pending.split("\n")
                pending = parts.pop()
                for part in parts:
                    line_no += 1
                    yield line_no, part
            pending += decoder.decode(b"", final=True)
        if pending:
            line_no += 1
            yield line_no, pending

    for batch in batches:
        contents = batch["content"] if "content" in batch else [None] * len(batch)
        for path, content in zip(batch["path"], contents):
            out_paths, out_nos, out_lines = [], [], []
            error = None
            try:
                for no, text in rows_of(path, content):
                    out_paths.append(path)
                    out_nos.append(no)
                    out_lines.append(text)
                    if len(out_nos) >= chunk_rows:
                        yield pd.DataFrame({"file_path": out_paths, "line_no": out_nos,
                                            "line": out_lines, "file_error": None})
                        out_paths, out_nos, out_lines = [], [], []
            except Exception as exc:  # any codec, encoding or I/O failure fails the file
                error = f"{type(exc).__name__}: {exc}"
            if out_nos:
                yield pd.DataFrame({"file_path": out_paths, "line_no": out_nos,
                                    "line": out_lines, "file_error": None})
            yield pd.DataFrame({"file_path": [path], "line_no": pd.array([None], dtype="Int64"),
                                "line": [None], "file_error": [error or ""]})


def book_files_in(spark: SparkSession, folder: str) -> DataFrame:
    """``path`` and ``length`` of the ``*.jsonl.zst`` files directly in a folder."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "*" + BOOK_SUFFIX).load(folder).select("path", "length")


def lines_of_readable_files(file_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split :func:`decompress_files` output into (lines, file status).

    Lines of files that failed to decode are removed, so a damaged file
    contributes nothing.  The status frame has one row per file:
    ``file_path, decoded (boolean), file_error``.
    """
    status = file_rows.filter(F.col("line_no").isNull()).select(
        "file_path",
        (F.col("file_error") == F.lit("")).alias("decoded"),
        F.when(F.col("file_error") != F.lit(""), F.col("file_error")).alias("file_error"),
    )
    failed = status.filter(~F.col("decoded")).select("file_path")
    lines = (
        file_rows.filter(F.col("line_no").isNotNull())
        .join(small_side(failed), "file_path", "left_anti")
        .select("file_path", "line_no", "line")
    )
    return lines, status
