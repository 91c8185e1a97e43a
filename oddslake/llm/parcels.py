"""Parcels: many hashed keys in one row.

Counting and looking up n-grams moves a few numbers per word.  A row for each
would cost more than the numbers, so tasks sort their keys into buckets and
send one row per bucket, with compressed columns.  A bucket is a range of the
keys' upper half; every key is in exactly one, whichever task sends it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from oddslake.llm.words import mixed

_WORD = np.uint64(0xC2B2AE3D27D4EB4F)


def gram_keys(history: np.ndarray, word: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each n-gram."""
    return mixed(mixed(history.astype(np.uint64)) + word.astype(np.uint64) * _WORD)


def buckets_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)


def starts(values: np.ndarray) -> np.ndarray:
    """Where runs of equal neighbours begin."""
    return np.flatnonzero(np.concatenate((np.ones(min(1, len(values)), bool), values[1:] != values[:-1])))


def near_order(keys: np.ndarray) -> np.ndarray:
    """Positions of 64-bit keys, sorted by all but the keys' lowest bits.

    Sorting numbers is far faster than sorting positions, so the positions
    stand in these bits.
    """
    keys = keys.view(np.uint64)
    low = np.uint64((1 << len(keys).bit_length()) - 1)
    return (np.sort(keys & ~low | np.arange(len(keys), dtype=np.uint64)) & low).astype(np.int64)


def order_of(keys: np.ndarray) -> np.ndarray:
    """The order of unsigned 64-bit keys, as ``np.argsort`` gives it."""
    order = near_order(keys)
    found = keys[order]
    return np.argsort(keys, kind="stable") if (found[1:] < found[:-1]).any() else order


def packed(values: np.ndarray, width: int = 8) -> bytes:
    """The lowest ``width`` bytes of 64-bit values, compressed byte by byte."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, 8)[:, :width].T
    return pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, size: int, kind: type = np.int64, width: int = 8) -> np.ndarray:
    planes = np.zeros((8, size), np.uint8)
    planes[:width] = np.frombuffer(pa.decompress(data, size * width, "zstd", asbytes=True), np.uint8).reshape(width, size)
    return np.ascontiguousarray(planes.T).view(kind).ravel()


def parcels(bucket: np.ndarray, columns: list[np.ndarray], widths: list[int] | None = None) -> list[pa.Array]:
    """One row per bucket: its number, its size, and each column packed.
    Equal buckets must be neighbours."""
    begin = starts(bucket)
    end = np.append(begin[1:], len(bucket)).astype(np.int64)
    rows = list(zip(begin.tolist(), end.tolist()))
    sent = [pa.array([packed(c[a:b], width) for a, b in rows], pa.binary()) for c, width in zip(columns, widths or [8] * len(columns))]
    return [pa.array(bucket[begin], pa.int32()), pa.array((end - begin)[: len(begin)], pa.int64()), *sent]


def opened(rows: pa.Table, names: list[str], kinds: list[type], widths: list[int] | None = None) -> list[np.ndarray]:
    """The columns of all parcels, one after the other."""
    sizes = rows["size"].to_pylist()
    out = []
    for name, kind, width in zip(names, kinds, widths or [8] * len(names)):
        parts = [unpacked(data, size, kind, width) for data, size in zip(rows[name].to_pylist(), sizes)]
        out.append(np.concatenate([np.zeros(0, kind), *parts]))
    return out
