"""Words of whole Arrow text columns, found and hashed without a Python object per word.

A word is a run of bytes other than the ASCII white space characters (space and
``\\x09`` to ``\\x0D``). Texts come as UTF-8 bytes; null counts as an empty text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at a time, which bounds the memory that a long text takes.
WINDOW = 1 << 20
#: Text bytes that an Arrow function handles at a time.
SLICE_BYTES = 4 << 20

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every output bit depends on every input bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, count: int) -> np.ndarray:
    factors = np.full(count, base, dtype=np.uint64)
    factors[:1] = 1
    return np.cumprod(factors, dtype=np.uint64)


BASE = 0x9E3779B97F4A7C15
POWERS = _powers(BASE, WINDOW)
INVERSES = _powers(pow(BASE, -1, 1 << 64), WINDOW)
WINDOW_POWER = np.array([pow(BASE, WINDOW, 1 << 64)], dtype=np.uint64)

EXACT = mix(np.arange(1, 257, dtype=np.uint64))
#: The same codes with A-Z counted as a-z.
LOWERED = EXACT.copy()
LOWERED[65:91] = EXACT[97:123]


@dataclass
class Words:
    """The words of a text column: where each starts and ends, each row's first byte and first word."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    origins: np.ndarray
    rows: np.ndarray

    def hashes(self, lower: bool = True, first: int | None = None, last: int | None = None) -> np.ndarray:
        """A 64-bit hash of every word, or of its ``first`` or ``last`` bytes only."""
        starts = self.starts if last is None else np.maximum(self.starts, self.ends - last)
        ends = self.ends if first is None else np.minimum(self.ends, self.starts + first)
        codes = LOWERED if lower else EXACT
        sums = self._sums(ends, codes) - self._sums(starts, codes)
        windows = _powers(pow(BASE, -WINDOW, 1 << 64), len(self.data) // WINDOW + 2)
        return mix(sums * INVERSES[starts % WINDOW] * windows[starts // WINDOW])

    def _sums(self, at: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """For each of the rising positions, the weighted sum of the bytes before it."""
        found = np.empty(len(at), dtype=np.uint64)
        total, scale = np.zeros(1, dtype=np.uint64), np.ones(1, dtype=np.uint64)
        for low in range(0, len(self.data) + 1, WINDOW):
            part = codes[self.data[low:low + WINDOW]]
            part *= POWERS[:len(part)]
            sums = np.zeros(len(part) + 1, dtype=np.uint64)
            np.cumsum(part, out=sums[1:])
            a, b = np.searchsorted(at, [low, low + WINDOW])
            found[a:b] = total + scale * sums[at[a:b] - low]
            total = total + scale * sums[-1:]
            scale = scale * WINDOW_POWER
        return found

    def lengths(self) -> np.ndarray:
        """Words in each row."""
        return np.diff(self.rows)


def split_words(texts: pa.Array | pa.ChunkedArray) -> Words:
    """Find the words of a binary or string column."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data or b"", dtype=np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    inside = ~SPACE[data]
    cut = np.zeros(len(data) + 1, dtype=bool)
    cut[offsets] = True
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | cut[1:-1]
    stops[:-1] &= ~inside[1:] | cut[1:-1]
    starts = np.flatnonzero(begins)
    return Words(data, starts, np.flatnonzero(stops) + 1, offsets, np.searchsorted(starts, offsets))


def sliced(texts: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges that hold about ``SLICE_BYTES`` of text each; a longer text has its own."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    groups = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
    edges = [0, *(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(texts)]
    return ((low, high) for low, high in zip(edges, edges[1:]) if high > low)
