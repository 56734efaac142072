"""Helpers shared by the text operators: stored steps and texts as byte arrays.

Heavy text work runs on Arrow batches. A batch's texts are one run of UTF-8
bytes, so words and their hashes come from a few NumPy passes over that run
instead of one Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from retailseg.session import scratch_path

U64 = np.uint64
CHUNK_BYTES = 1 << 20

# Bytes that end a word: blank, tab, line feed, vertical tab, form feed, carriage return.
SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers: dict[str, np.ndarray] = {}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One named Parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def store(df: DataFrame, name: str) -> DataFrame:
    """Write a step's result to the cluster's shared folder and read it back.

    Later steps then start from files that every executor can read, whichever
    executors are lost meanwhile.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    x = x ^ (x >> U64(30))
    x = x * U64(0xBF58476D1CE4E5B9)
    x ^= x >> U64(27)
    x *= U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64, at least n of each."""
    if len(_powers.get("up", ())) < n:
        size = max(n, CHUNK_BYTES + 1)
        for key, base in (("up", _BASE), ("down", _INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[key] = np.cumprod(steps, dtype=np.uint64)
    return _powers["up"][:n], _powers["down"]


class Texts(NamedTuple):
    """Consecutive texts of a batch: their rows, joined bytes and byte offsets."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Texts]:
    """Cut a text column into runs of whole texts of about `limit` bytes; null counts as empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if len(column) == 0:
        return
    _, offsets_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offsets_buffer, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data_buffer, dtype=np.uint8) if data_buffer else np.zeros(0, dtype=np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1)
        yield Texts(row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row])
        row = end


def prefix_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums from which :func:`span_hashes` reads the hash of any span of bytes."""
    up, down = _power_table(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[: len(data)], out=sums[1:])
    return sums, down


def code_hashes(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Like :func:`prefix_hashes`, for spans of characters instead of bytes."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4").astype(np.uint64)
    up, down = _power_table(len(codes) + 1)
    sums = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(mix(codes + U64(1)) * up[: len(codes)], out=sums[1:])
    return sums, down


def span_hashes(hashes: tuple[np.ndarray, np.ndarray], start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the byte spans [start, end); equal bytes give equal hashes."""
    sums, down = hashes
    return mix((sums[end] - sums[start]) * down[start])


class Words(NamedTuple):
    """Words in order: start and end byte, index of their text, and 64-bit hash."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Every maximal run of bytes other than white space, never across two texts."""
    inside = ~SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    after_gap = edge[:-1].copy()
    after_gap[1:] |= ~inside[:-1]
    before_gap = edge[1:].copy()
    before_gap[:-1] |= ~inside[1:]
    start = np.flatnonzero(inside & after_gap)
    end = np.flatnonzero(inside & before_gap) + 1
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(start, offsets)))
    return Words(start, end, text, span_hashes(prefix_hashes(data), start, end))


class HashTable:
    """Numbers 0, 1, 2, ... for 64-bit hashes in the order they were added, looked up many at a time."""

    def __init__(self, most: int):
        self.most, self.bits = most, max(4, (2 * most).bit_length())
        self.clear()

    def clear(self) -> None:
        self.count = 0
        self.hashes = np.zeros(1 << self.bits, dtype=np.uint64)
        self.numbers = np.full(1 << self.bits, -1, dtype=np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each hash, -1 for unknown ones."""
        slot = (hashes >> U64(64 - self.bits)).astype(np.int64)
        found = self.numbers[slot]
        left = np.flatnonzero((self.hashes[slot] != hashes) & (found >= 0))
        found[left] = -1
        slot = slot[left]
        while len(left):
            slot = (slot + 1) & ((1 << self.bits) - 1)
            number = self.numbers[slot]
            same = self.hashes[slot] == hashes[left]
            found[left[same]] = number[same]
            on = ~same & (number >= 0)
            left, slot = left[on], slot[on]
        return found

    def add(self, hashes: np.ndarray) -> None:
        """Add distinct hashes that are not in the table; keep `count` within `most`."""
        number = np.arange(self.count, self.count + len(hashes), dtype=np.int32)
        self.count += len(hashes)
        slot = (hashes >> U64(64 - self.bits)).astype(np.int64)
        while len(hashes):
            free = np.flatnonzero(self.numbers[slot] < 0)
            self.numbers[slot[free]] = number[free]
            own = self.numbers[slot] == number
            self.hashes[slot[own]] = hashes[own]
            hashes, number, slot = hashes[~own], number[~own], (slot[~own] + 1) & ((1 << self.bits) - 1)


def gather_runs(values: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The runs values[start : start + size], one after the other."""
    ends = np.cumsum(size)
    return values[np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - ends + size, size)]


class Growing:
    """An array that grows at its end without being copied each time."""

    def __init__(self, kind: str):
        self._all, self._size = np.zeros(1024, dtype=kind), 0

    def extend(self, values: np.ndarray) -> np.ndarray:
        """Append values; returns everything so far."""
        end = self._size + len(values)
        if end > len(self._all):
            larger = np.zeros(max(end, 2 * len(self._all)), dtype=self._all.dtype)
            larger[: self._size] = self._all[: self._size]
            self._all = larger
        self._all[self._size : end] = values
        self._size = end
        return self._all[:end]

    def cut(self, size: int) -> np.ndarray:
        """Forget all but the first `size` values; returns these."""
        self._size = size
        return self._all[:size]
