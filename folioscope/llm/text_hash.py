"""Vectorised 64-bit hashes of words, word shingles and byte strings.

Texts are hashed from their UTF-8 bytes with numpy, whole batches at a time. A
string's hash is a polynomial in a fixed base over random byte values, taken from
running sums, so that any substring costs two look-ups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
#: Bytes of text whose shingles are hashed together; that takes some fifty times as much memory.
SHINGLED_BYTES = 1 << 18
_LANES = np.random.default_rng(20240501).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_LOWER = np.array([_BYTES[b + 32] if 65 <= b <= 90 else _BYTES[b] for b in range(256)])
_SPACE = np.array([b == 0x20 or 0x09 <= b <= 0x0D for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    def run(base: int) -> np.ndarray:
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        return np.cumprod(steps)

    return run(BASE), run(pow(BASE, -1, 2**64))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to n of the base and of its inverse modulo 2**64."""
    size = 1 << max(19, n.bit_length())
    up, down = _powers(size)
    return up[: n + 1], down[: n + 1]


def text_slices(texts: pa.Array | pa.ChunkedArray, most: int = 1 << 20) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Runs of whole texts of about ``most`` bytes: first row, bytes, row offsets.

    A null counts as an empty text. A longer text forms a run of its own.
    """
    for chunk in texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]:
        binary = chunk.cast(pa.large_string()).fill_null("")
        offsets = np.frombuffer(binary.buffers()[1], np.int64)[binary.offset : binary.offset + len(binary) + 1]
        data = np.frombuffer(binary.buffers()[2] or b"", np.uint8)
        first = 0
        while first < len(binary):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
            yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
            first = last


class Prefix:
    """Running sums of a byte array that give the hash of any substring."""

    def __init__(self, data: np.ndarray, table: np.ndarray = _BYTES):
        up, self._down = powers(len(data))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(table[data] * up[: len(data)], out=self._sums[1:])

    def hashes(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._down[start] + (end - start).astype(np.uint64))


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each word: A-Z in lower case, split at ASCII white space."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    inside = ~_SPACE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    start = inside.copy()
    start[1:] &= ~inside[:-1] | edge[1:-1]
    end = inside.copy()
    end[:-1] &= ~inside[1:] | edge[1:-1]
    start, end = np.flatnonzero(start), np.flatnonzero(end) + 1
    return np.searchsorted(offsets, start, "right") - 1, Prefix(data, _LOWER).hashes(start, end)


def shingle_hashes(data: np.ndarray, offsets: np.ndarray, width: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of each run of ``width`` words, in text order.

    A text with fewer words yields its whole word sequence once; a text without
    words yields nothing.
    """
    row, word = word_hashes(data, offsets)
    n = max(0, len(word) - width + 1)
    value = np.zeros(n, np.uint64)
    for i in range(width):
        value += word[i : i + n] * _LANES[i]
    whole = row[:n] == row[width - 1 : width - 1 + n]
    rows, values = [row[:n][whole]], [mix(value[whole])]
    counts = np.bincount(row, minlength=len(offsets) - 1)
    few = np.flatnonzero((counts > 0) & (counts < width))
    if len(few):
        first = np.searchsorted(row, few)
        value = np.zeros(len(few), np.uint64)
        for i in range(width - 1):
            there = counts[few] > i
            value[there] += word[first[there] + i] * _LANES[i]
        rows.append(few)
        values.append(mix(value + counts[few].astype(np.uint64)))
        order = np.argsort(np.concatenate(rows), kind="stable")
        return np.concatenate(rows)[order], np.concatenate(values)[order]
    return rows[0], values[0]


def shingle_sets(texts: pa.Array | pa.ChunkedArray, width: int = 5) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, data, offsets in text_slices(texts, SHINGLED_BYTES):
        row, value = shingle_hashes(data, offsets, width)
        ends = np.searchsorted(row, np.arange(len(offsets)))
        for a, b in zip(ends[:-1], ends[1:]):
            yield np.unique(value[a:b])
