"""Whole texts as numpy arrays: words and their hashes without per-word Python work.

Tasks receive Arrow batches; :func:`text_chunks` cuts each batch into chunks of
about a megabyte (a longer text forms a chunk alone), which bounds the memory of
the numpy temporaries whatever the batch holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 20
# Words are runs of bytes other than space, tab, \n, \v, \f and \r.
SEPARATORS = np.zeros(256, bool)
SEPARATORS[[32, 9, 10, 11, 12, 13]] = True

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


@dataclass
class TextChunk:
    """``data`` holds the UTF-8 bytes of rows ``first .. first + len(ends) - 1``, back to back."""

    first: int
    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def text_chunks(column: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[TextChunk]:
    """Chunks of a string column; a null text counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_binary()).fill_null(b"")
    if len(column) == 0:
        return
    _, offsets, values = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(values, np.uint8) if values is not None and values.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        stop = max(row + 1, int(np.searchsorted(offsets, offsets[row] + max_bytes, "right")) - 1)
        own = offsets[row:stop + 1] - offsets[row]
        yield TextChunk(row, data[offsets[row]:offsets[stop]], own[:-1], own[1:])
        row = stop


def row_slices(batch: pa.RecordBatch, column: int, max_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of ``batch`` with up to ``max_bytes`` of text in ``column``; a longer text stands alone."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes, dtype=np.int64)
    row = 0
    while row < len(batch):
        before = ends[row - 1] if row else 0
        stop = max(row + 1, int(np.searchsorted(ends, before + max_bytes, "right")))
        yield batch.slice(row, stop - row)
        row = stop


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers (the finalizer of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(1)
def byte_codes() -> np.ndarray:
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
        steps[0] = 1
        known = _POWERS[base] = np.multiply.accumulate(steps)
    return known[:n]


class SpanHasher:
    """64-bit hashes of any spans of ``data``, by differences of one running sum.

    ``data`` holds bytes, or other items with a random 64-bit code for each in ``codes``.
    """

    def __init__(self, data: np.ndarray, codes: np.ndarray | None = None):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        codes = byte_codes()[data] if codes is None else codes
        np.cumsum(codes * _powers(_MULTIPLIER, len(data)), out=self.sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        own = (self.sums[ends] - self.sums[starts]) * _powers(_INVERSE, len(self.sums))[starts]
        return mix(own + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Word spans of a chunk; ``text`` is each word's row within the chunk."""

    starts: np.ndarray
    ends: np.ndarray
    text: np.ndarray


def words_of(chunk: TextChunk, separators: np.ndarray = SEPARATORS) -> Words:
    inside = np.zeros(len(chunk.data) + 2, bool)
    inside[1:-1] = ~separators[chunk.data]
    begins = inside[1:] & ~inside[:-1]
    stops = ~inside[1:] & inside[:-1]
    # A text's end also ends its last word, even where the next text begins with one.
    edges = chunk.starts[1:]
    joined = edges[inside[edges] & inside[edges + 1]]
    begins[joined] = True
    stops[joined] = True
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops)
    return Words(starts, ends, np.searchsorted(chunk.ends, starts, "right"))


def shingle_hashes(hashes: np.ndarray, text: np.ndarray, size: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of ``size`` consecutive words and the text of each.

    A text of fewer words gives one shingle of all its words.
    """
    n = len(hashes)
    if n == 0:
        return hashes, text
    out = hashes.copy()
    whole = np.zeros(n, bool)
    for k in range(1, size):
        last = max(n - k, 0)
        same = np.zeros(n, bool)
        same[:last] = text[k:] == text[:last]
        later = np.zeros(n, np.uint64)
        later[:last] = hashes[k:]
        out = out * np.uint64(_MULTIPLIER) + np.where(same, later, np.uint64(k))
        whole = same
    if size == 1:
        whole[:] = True
    first = np.r_[True, text[1:] != text[:-1]]
    keep = whole | first
    return mix(out[keep]), text[keep]
