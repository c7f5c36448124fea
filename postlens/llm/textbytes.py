"""Texts as flat byte arrays, with hashes of any span in constant time.

The operators on whole texts work on batches: the UTF-8 bytes of many documents in one numpy
array, plus the offsets where documents begin.  A prefix polynomial hash over that array gives
the hash of any span from two lookups, so words, shingles and windows are hashed without a
Python loop over their characters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BATCH_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_WORD = (1 << 64) - 1

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any of them can pick a bucket or an order."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


class Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, BATCH_BYTES + BATCH_BYTES // 4)
            def series(base: int) -> np.ndarray:
                steps = np.full(size, base, dtype=np.uint64)
                steps[0] = 1
                return np.multiply.accumulate(steps)
            self.up, self.down = series(_BASE), series(pow(_BASE, -1, 1 << 64))
        return self.up[:n], self.down[:n]


class Hashed:
    """Prefix hashes of a byte array; ``spans`` gives the hash of each ``[start, end)``.

    Modulo a power of two, some long strings have equal polynomial hashes whatever the base is, so spans of ``LONG``
    bytes and more get a cryptographic hash instead.
    """

    LONG = 1024

    def __init__(self, data: np.ndarray, powers: Powers) -> None:
        self.data = data
        up, self.down = powers.upto(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_CODES[data] * up[:len(data)], out=self.sums[1:])

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        found = (self.sums[end] - self.sums[start]) * self.down[start]
        for i in np.flatnonzero(end - start >= self.LONG):
            found[i] = int.from_bytes(hashlib.blake2b(self.data[start[i]:end[i]].tobytes(), digest_size=8).digest(), "little")
        return found


def flat(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array and the n+1 offsets of the texts (null: empty)."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", dtype=np.uint8)[offsets[0]:offsets[-1]]
    return data, offsets - offsets[0]


def pieces(batch: pa.RecordBatch, column: str, size: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``size`` bytes of text; a longer text comes alone."""
    if not len(batch):
        return
    _, offsets = flat(batch[column])
    start = 0
    while start < len(batch):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + size, side="right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word (a run without ASCII white space), and the number of words
    before each text (n+1 values)."""
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return none, none, np.zeros(len(offsets), dtype=np.int64)
    solid = ~SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1] | edge[1:-1]
    last[:-1] &= ~solid[1:] | edge[1:-1]
    start = np.flatnonzero(first)
    return start, np.flatnonzero(last) + 1, np.searchsorted(start, offsets)
