"""Words of a whole column of texts as flat numpy arrays, found and hashed without a Python loop.

Texts are taken as UTF-8 bytes.  A separator set holds ASCII characters only,
so a multi-byte character is never cut.  Word hashes are polynomials in 64 bit
arithmetic, finished with a bit mixer; equal words have equal hashes, and
different words collide with a chance of about 2**-64 a pair.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITE_SPACE = bytes(range(9, 14)) + b" "
NOT_ALPHANUMERIC = bytes(c for c in range(128) if not chr(c).isalnum())

WINDOW_BYTES = 1 << 20
_BASE = np.uint64(0x9E3779B97F4A7C15)
_STEP = 1 << 12


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


*_LOW, _STEP_BASE = _powers(_BASE, _STEP + 1)
_LOW = np.array(_LOW, dtype=np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Word hashes in text order; the words of text i are ``offsets[i]`` to ``offsets[i + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray

    def grams(self, k: int) -> np.ndarray:
        """Hash of the k words from each word on; only entries whose k words lie in one text mean anything."""
        n = len(self.hashes) - k + 1
        if n <= 0:
            return np.zeros(0, dtype=np.uint64)
        out = self.hashes[:n].copy()
        for j in range(1, k):
            out = out * _BASE + self.hashes[j : n + j]
        return mix(out)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the bounds of each text in them; a missing text is empty."""
    column = column.fill_null("").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if data is None or not len(column):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(column) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]


def _hashes(data: np.ndarray, inside: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash of the word at each start, working on about a megabyte at a time."""
    out = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        begin = starts[first]
        last = max(int(np.searchsorted(starts, begin + WINDOW_BYTES)), first + 1)
        end = starts[last] if last < len(starts) else len(data)
        own = starts[first:last] - begin
        place = np.arange(end - begin) - np.repeat(own, np.diff(np.append(own, end - begin)))
        value = np.where(inside[begin:end], data[begin:end].astype(np.uint64) + np.uint64(1), np.uint64(0))
        value *= _LOW[place % _STEP]
        if place.max() >= _STEP:
            value *= _powers(_STEP_BASE, int(place.max()) // _STEP + 1)[place // _STEP]
        out[first:last] = np.add.reduceat(value, own)
        first = last
    return mix(out)


def find_words(column: pa.Array, separators: bytes, lower: bool = True) -> Words:
    """Words of every text: runs without a separator.  ``lower`` maps A-Z to a-z first."""
    data, bounds = text_bytes(column)
    if lower:
        data = np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)
    is_separator = np.zeros(256, dtype=bool)
    is_separator[np.frombuffer(separators, dtype=np.uint8)] = True
    inside = ~is_separator[data]
    start = inside.copy()
    start[1:] &= ~inside[:-1]
    heads = bounds[:-1][bounds[:-1] < len(data)]
    start[heads] = inside[heads]
    starts = np.flatnonzero(start)
    return Words(_hashes(data, inside, starts), np.searchsorted(starts, bounds))


def list_array(parts: list[np.ndarray], kind: pa.DataType) -> pa.ListArray:
    """One list for each part."""
    offsets = np.zeros(len(parts) + 1, dtype=np.int32)
    np.cumsum([len(p) for p in parts], out=offsets[1:])
    values = np.concatenate(parts) if parts else np.zeros(0)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values).cast(kind))
