"""Texts as NumPy arrays: word boundaries and fingerprints of any span in constant time.

Operators read Arrow batches. Their texts already lie end to end in one UTF-8
buffer, so words and rolling hashes are computed for many documents at once.
Every word rule used here splits at ASCII characters only, which makes bytes
and characters agree on where words begin and end.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 19
_BASE = np.uint64(0x9E3779B97F4A7C13)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C13, -1, 1 << 64))
_BYTE_CODES = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]

WHITESPACE = np.ones(256, bool)
WHITESPACE[[0x20, *range(0x09, 0x0E)]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the differences of 64-bit values over all their bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for i, factor in enumerate((_BASE, _INVERSE)):
            steps = np.full(max(n, SLICE_BYTES + 2), factor, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers


class Fingerprints:
    """Hashes of the spans of one sequence of 64-bit codes, equal for equal spans."""

    def __init__(self, codes: np.ndarray):
        powers, self._inverse = _power_tables(len(codes) + 1)
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * powers[: len(codes)], out=self._sums[1:])

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start])

    def grams(self, length: int) -> np.ndarray:
        """The hash of the ``length`` codes from each position on."""
        n = len(self._sums) - length
        if n <= 0:
            return np.empty(0, np.uint64)
        return mix((self._sums[length:] - self._sums[:n]) * self._inverse[:n])


def byte_codes(data: np.ndarray) -> np.ndarray:
    return _BYTE_CODES[data]


@dataclass
class Texts:
    """Consecutive rows of a batch: ``data[offsets[i]:offsets[i + 1]]`` is text i."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def text_slices(column: pa.Array | pa.ChunkedArray, max_bytes: int = SLICE_BYTES) -> Iterator[Texts]:
    """The texts of a column in slices of about ``max_bytes``, nulls as empty
    texts. A longer text is a slice of its own."""
    row = 0
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        values = chunk.cast(pa.large_binary()).fill_null(b"")
        if not len(values):
            continue
        _, offsets, data = values.buffers()
        offsets = np.frombuffer(offsets, np.int64)[values.offset : values.offset + len(values) + 1]
        data = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
        start = 0
        while start < len(values):
            end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1)
            end = min(end, len(values))
            yield Texts(row + start, data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start])
            start = end
        row += len(values)


@dataclass
class Words:
    """The words of a slice: byte spans, and ``first[i]:first[i + 1]`` are those of text i."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    codes: np.ndarray


def words(texts: Texts, alphabet: np.ndarray, lower: bool) -> Words:
    """Maximal runs of the bytes in ``alphabet``, after lower-casing A-Z if asked."""
    data = LOWER[texts.data] if lower else texts.data
    inside = alphabet[data]
    before = np.empty_like(inside)
    before[:1] = False
    before[1:] = inside[:-1]
    edges = texts.offsets[:-1][texts.offsets[:-1] < len(data)]
    before[edges] = False
    start = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1:] = False
    after[:-1] = inside[1:]
    after[edges[edges > 0] - 1] = False
    end = np.flatnonzero(inside & ~after) + 1
    codes = Fingerprints(byte_codes(data)).spans(start, end)
    return Words(start, end, np.searchsorted(start, texts.offsets), codes)


def whole_windows(first: np.ndarray, length: int, total: int) -> np.ndarray:
    """For each start of ``length`` consecutive items, whether they lie in one text.
    ``first`` holds where each text's items begin, and their total at its end."""
    n = total - length + 1
    if n <= 0:
        return np.zeros(0, bool)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    return text[:n] == text[length - 1 :]


def runs(marked: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the maximal runs of marked items, none beyond its text."""
    edge = np.zeros(len(marked) + 1, bool)
    edge[first] = True
    padded = np.concatenate([[False], marked, [False]])
    start = np.flatnonzero(padded[1:-1] & (~padded[:-2] | edge[:-1]))
    end = np.flatnonzero(padded[1:-1] & (~padded[2:] | edge[1:])) + 1
    return start, end


def covered(starts: np.ndarray, length: int, total: int) -> np.ndarray:
    """Which of ``total`` items lie in a window of ``length`` from one of ``starts``."""
    steps = np.zeros(total + 1, np.int32)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.minimum(starts + length, total), -1)
    return np.cumsum(steps[:-1]) > 0


def member(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which values are in a sorted array."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    at = np.searchsorted(ordered, values)
    at[at == len(ordered)] = 0
    return ordered[at] == values
