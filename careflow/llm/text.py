"""Vectorised word, line and shingle access to the texts of an Arrow batch.

Words are maximal runs of bytes other than ASCII white space (space, tab to
carriage return).  Everything works on the UTF-8 bytes of many texts at once;
a text is never cut, and a null text has no words.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts handled at once; one longer text is handled alone.
SLICE_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (a bijection)."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def give_back_memory() -> None:
    """Return memory that nothing uses any more to the system, from Arrow's pool and, where the C library can, from its heap."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def slices(batches: Iterator[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows whose texts hold about ``SLICE_BYTES`` together.

    Workers live on between tasks, so what the task before left is given back first, and Arrow's unused memory last.
    """
    give_back_memory()
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes.astype(np.int64)) // SLICE_BYTES
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)
    pa.default_memory_pool().release_unused()


class Spans(NamedTuple):
    """Runs of bytes: the text each belongs to, its first byte and the byte after it."""

    doc: np.ndarray
    start: np.ndarray
    stop: np.ndarray


class Texts:
    """The bytes of some texts with their boundaries; ``lower`` folds A-Z."""

    def __init__(self, column: pa.Array, lower: bool = False):
        col = pc.fill_null(column.cast(pa.large_binary()), b"")
        ends = np.frombuffer(col.buffers()[1], dtype=np.int64)[col.offset : col.offset + len(col) + 1] if len(col) else np.zeros(1, np.int64)
        data = np.frombuffer(col.buffers()[2] or b"", dtype=np.uint8)[ends[0] : ends[-1]]
        self.offsets = ends - ends[0]
        self.bytes = np.where((data >= 65) & (data <= 90), data + 32, data).astype(np.uint8) if lower else data
        self.space = (self.bytes == 32) | ((self.bytes >= 9) & (self.bytes <= 13))
        self._sums: np.ndarray | None = None

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def spans(self, is_break: np.ndarray) -> Spans:
        """Maximal runs without a break that lie within one text."""
        n = len(self.bytes)
        edge = np.zeros(n + 1, dtype=bool)
        edge[self.offsets] = True
        keep = ~is_break
        before = np.concatenate([[False], keep[:-1]]) if n else keep
        after = np.concatenate([keep[1:], [False]]) if n else keep
        start = np.flatnonzero(keep & (~before | edge[:-1]))
        stop = np.flatnonzero(keep & (~after | edge[1:])) + 1
        return Spans(np.searchsorted(self.offsets, start, side="right") - 1, start, stop)

    def words(self) -> Spans:
        return self.spans(self.space)

    def hashes(self, s: Spans) -> np.ndarray:
        """64-bit hash of the bytes of each span, wherever it stands."""
        if self._sums is None:
            powers = np.full(len(self.bytes), _BASE, dtype=np.uint64)
            np.multiply.accumulate(powers, out=powers)
            powers *= self.bytes.astype(np.uint64) + np.uint64(1)
            self._sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(powers, dtype=np.uint64)])
        back = np.full(len(self.bytes) + 1, _INVERSE, dtype=np.uint64)
        np.multiply.accumulate(back, out=back)
        return mix((self._sums[s.stop] - self._sums[s.start]) * back[s.start])

    def per_text(self, flags: np.ndarray) -> np.ndarray:
        """How many flagged bytes each text has."""
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return sums[self.offsets[1:]] - sums[self.offsets[:-1]]


def windows(doc: np.ndarray, hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word position and hash of every run of ``size`` words within one text."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.flatnonzero(doc[:n] == doc[size - 1 :])
    out = np.zeros(len(at), np.uint64)
    for k in range(size):
        out = out * np.uint64(0xD6E8FEB86659FD93) + hashes[at + k]
    return at, mix(out)
