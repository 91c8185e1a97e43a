"""Byte-level BPE encoding by prefix dynamic programming.

For every prefix of a piece of text there is exactly one valid last token:
the token ending there that forms a valid pair with the last token of what
precedes it.  Storing that token for each prefix makes encoding linear in the
text's length, makes appending exact without encoding the start again, and
lets an edit be encoded again from where it begins.

The vocabulary comes from a file of base64 tokens and ranks; it is read by
the session's program and sent to the tasks.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from oddslake.llm.tables import documents

RANKS_FILE = "byte_bpe_50k.tiktoken"
# Texts are split by this pattern, and each match is encoded by itself.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Pieces and token pairs that a task remembers before it starts afresh.
REMEMBERED = 500_000


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class BytePairs:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.longest = max(map(len, ranks), default=1)
        self.split = regex.compile(PIECES)
        # Finds all tokens that end at each position; bytes stand as Latin-1.
        self.finder = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.finder.add_word(token.decode("latin-1"), (rank, len(token)))
        self.finder.make_automaton()
        self.pairs: dict[tuple[int, int], bool] = {}
        self.pieces: dict[str, tuple[int, ...]] = {}

    def valid_pair(self, left: int, right: int) -> bool:
        """Whether merging the two tokens' bytes by rank ends in exactly them."""
        known = self.pairs.get((left, right))
        if known is None:
            parts = [bytes([b]) for b in self.tokens[left] + self.tokens[right]]
            while True:
                best = min(((self.ranks.get(a + b, 1 << 60), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))), default=(1 << 60, 0))
                if best[0] == 1 << 60:
                    break
                parts[best[1] : best[1] + 2] = [parts[best[1]] + parts[best[1] + 1]]
            if len(self.pairs) >= REMEMBERED:
                self.pairs.clear()
            known = self.pairs[left, right] = parts == [self.tokens[left], self.tokens[right]]
        return known

    def extend(self, data: bytes, last: list[int]) -> list[int]:
        """Fill in the last token of each prefix of ``data`` beyond those in
        ``last``; entry i belongs to the prefix of i + 1 bytes."""
        known = len(last)
        begin = max(0, known + 1 - self.longest)
        for at, (token, length) in self.finder.iter(data[begin:].decode("latin-1")):
            end = begin + at
            if end == known and (end + 1 == length or self.pairs.get((last[end - length], token)) or self.valid_pair(last[end - length], token)):
                last.append(token)
                known += 1
        if known < len(data):
            raise ValueError("the vocabulary lacks a single byte")
        return last

    def edit(self, old: bytes, last: list[int], new: bytes) -> list[int]:
        """Last tokens of ``new``, taking over those of the bytes that both
        begin with."""
        same = len(os.path.commonprefix([old, new]))
        return self.extend(new, last[:same])

    def read_back(self, data: bytes, last: list[int]) -> tuple[int, ...]:
        """The tokens of the whole, found from its end."""
        ids, end = [], len(data)
        while end:
            ids.append(last[end - 1])
            end -= len(self.tokens[ids[-1]])
        return tuple(reversed(ids))

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        ids = self.pieces.get(piece)
        if ids is None:
            data = piece.encode()
            whole = self.ranks.get(data)
            ids = (whole,) if whole is not None else self.read_back(data, self.extend(data, []))
            if len(self.pieces) >= REMEMBERED:
                self.pieces.clear()
            if len(data) <= 64:
                self.pieces[piece] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        known, ids = self.pieces, []
        for piece in self.split.findall(text):
            ids += known.get(piece) or self.encode_piece(piece)
        return ids

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


_ready: dict[int, BytePairs] = {}


def encoder(ranks) -> BytePairs:
    """The task's encoder for a broadcast vocabulary, made once per process."""
    if ranks.value["key"] not in _ready:
        _ready.clear()
        _ready[ranks.value["key"]] = BytePairs(ranks.value["ranks"])
    return _ready[ranks.value["key"]]


def encode_documents(docs: DataFrame, folder: str | None = None, carried: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: doc_id, ids (tokens), decoded (their bytes), and
    the columns of ``docs`` named in ``carried``.

    Null and empty texts have no tokens.  ``folder`` holds the vocabulary file
    and defaults to the environment variable TOKENIZER_DIR.
    """
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    ranks = docs.sparkSession.sparkContext.broadcast({"key": path, "ranks": read_ranks(path)})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = encoder(ranks)
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                part = batch.slice(at, 64)
                ids = [coder.encode(t.as_py() or "") for t in part.column(1)]
                decoded = pa.array([coder.decode(i) for i in ids], pa.binary())
                columns = [part.column(0), pa.array(ids, pa.list_(pa.int32())), decoded, *part.columns[2:]]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "ids", "decoded", *carried])

    rows = docs.select("doc_id", "text", *carried)
    schema = "".join(f", {name} {kind}" for name, kind in rows.dtypes[2:])
    return rows.mapInArrow(run, "doc_id long, ids array<int>, decoded binary" + schema)


def digests(encoded: DataFrame) -> DataFrame:
    """Token counts and digests of encoded documents."""
    listed = F.array_join(F.col("ids").cast("array<string>"), " ")
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode all documents, decode the tokens and give both digests."""
    return digests(encode_documents(documents(spark, root)))
