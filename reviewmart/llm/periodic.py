"""Find passages that repeat the same words over and over, and collapse them.

A square is a stretch of words followed by itself. Squares are caught while words
are appended: for every power of two there are catchers, each holding a completed
block of that many words. A new word completes one block of each length, which is
compared with the catchers still waiting. The first return of a catcher's block,
no further away than its own length, ends a square. Squares of one period that
overlap merge into a run.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reviewmart.llm.arrays import WHITESPACE, Texts, Words, mix, text_slices, words
from reviewmart.llm.columns import add_columns, joined

_STEP = np.uint64(0xD6E8FEB86659FD93)
#: Comparisons made at once.
_CHUNK = 1 << 22


def _first_return(blocks: np.ndarray, every: int, length: int) -> np.ndarray:
    """For the block at each multiple of ``every``, how many words later the same
    block completes again. 0 if it doesn't within ``length`` words."""
    ahead = np.concatenate([blocks, np.zeros(length, np.uint64)])
    held = blocks[::every]
    found = np.zeros(len(held), np.int64)
    if length <= 16:
        for distance in range(length, 0, -1):
            found[ahead[distance : distance + len(blocks) : every] == held] = distance
        return found
    waiting = np.lib.stride_tricks.sliding_window_view(ahead[1:], length)[::every]
    rows = max(1, _CHUNK // length)
    for at in range(0, len(held), rows):
        same = waiting[at : at + rows] == held[at : at + rows, None]
        back = np.flatnonzero(same.any(axis=1))
        found[at + back] = same[back].argmax(axis=1) + 1
    return found


def _extend(codes: np.ndarray, edge: np.ndarray, period: np.ndarray, step: int) -> None:
    """Move edges outwards, in place, while the next word equals the one a period away."""
    active = np.arange(len(edge))
    while len(active):
        word = edge[active] - (step < 0)
        inside = (word >= 0) & (word < len(codes))
        active, word = active[inside], word[inside]
        same = codes[word] == codes[word - step * period[active]]
        active = active[same]
        edge[active] += step


def find_runs(codes: np.ndarray, longest: int, periods: int, words_at_least: int) -> np.ndarray:
    """Runs as rows of start, end and smallest period, of ``periods`` periods or more.

    Catchers stand at every half of their block's length. A run of four periods
    then holds a catcher's block and its return for the power of two that
    follows the period, so none is missed."""
    found, blocks, length = [np.empty((0, 3), np.int64)], codes, 1
    while len(blocks) and periods * (length // 2 + 1) <= longest:
        every = max(1, length // 2)
        period = _first_return(blocks, every, length)
        first = np.flatnonzero(np.diff(period, prepend=-1))
        last = np.append(first[1:], len(period)) - 1
        use = period[first] > length // 2  # shorter periods belong to shorter blocks
        first, last, period = first[use], last[use], period[first[use]]
        start, end = first * every, last * every + period + length
        enough = np.maximum(words_at_least, periods * period)
        use = end - start + 2 * every >= enough
        start, end, period, enough = start[use], end[use], period[use], enough[use]
        _extend(codes, start, period, -1)
        _extend(codes, end, period, 1)
        use = end - start >= enough
        found.append(np.column_stack([start, end, period])[use])
        blocks = mix(blocks[:-length] * _STEP + blocks[length:]) if len(blocks) > length else blocks[:0]
        length *= 2
    return np.concatenate(found)


def _runs_by_text(found: Words, periods: int, words_at_least: int) -> tuple[np.ndarray, np.ndarray]:
    """The row of each run's text, and the runs in words of the slice, by start and period."""
    count = np.diff(found.first)
    borders = mix(np.arange(1, len(count) + 1, dtype=np.uint64) * _STEP)  # differ, so that no run crosses them
    codes = np.insert(found.codes, found.first[1:], borders)
    runs = find_runs(codes, int(count.max(initial=0)), periods, words_at_least)
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    text = np.searchsorted(found.first[1:] + np.arange(len(count)), runs[:, 0])
    runs[:, :2] -= text[:, None]
    return text, runs


def _join_words(texts: Texts, found: Words, keep: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single spaces."""
    data, out = texts.data.copy(), np.zeros(len(texts.data) + 1, np.int8)
    kept = np.flatnonzero(keep)
    np.add.at(out, found.start[kept], 1)
    np.add.at(out, found.end[kept], -1)
    shown = np.cumsum(out[:-1], dtype=np.int8).astype(bool)
    text = np.searchsorted(found.first, kept, "right") - 1
    spaces = found.end[kept[:-1][text[:-1] == text[1:]]]
    data[spaces], shown[spaces] = 0x20, True
    offsets = np.concatenate([[0], np.cumsum(shown)])[texts.offsets]
    return pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data[shown])
    ).cast(pa.string())


def collapse_runs(
    documents: DataFrame, text: str = "text", periods: int = 4, words_at_least: int = 6
) -> DataFrame:
    """Documents with the ``runs`` in their texts, and the text ``collapsed``.

    A run is a stretch of words in which words a fixed distance apart are equal,
    that no neighbouring word extends. The distance is the smallest possible, its
    period. Runs count from ``periods`` periods (at least 4) and
    ``words_at_least`` words on, and are listed by start, then period, with start
    and length in words. ``collapsed`` keeps the first period of each run and all
    words outside, joined by single spaces; a word goes if any run drops it.

    Words are runs of characters other than ASCII white space. Null and empty
    texts have no runs and collapse to the empty text. All other columns stay;
    columns named ``runs`` or ``collapsed`` are replaced. No shuffle takes place,
    and work for a text of n words grows with n log n, whatever its runs."""
    if periods < 4:
        raise ValueError("runs have at least 4 periods")

    def compute() -> Callable[[pa.RecordBatch], dict[str, object]]:
        return lambda batch: _collapse(text_slices(batch.column(text)), periods, words_at_least)

    return add_columns(documents, "runs array<struct<start: long, length: long, period: long>>, collapsed string", compute)


def _collapse(slices: Iterator[Texts], periods: int, words_at_least: int) -> dict[str, object]:
    lists, collapsed = [], []
    for texts in slices:
        found = words(texts, WHITESPACE, lower=False)
        row, runs = _runs_by_text(found, periods, words_at_least)
        steps = np.zeros(len(found.codes) + 1, np.int64)
        np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
        np.add.at(steps, runs[:, 1], -1)
        collapsed.append(_join_words(texts, found, np.cumsum(steps[:-1]) == 0))
        fields = [runs[:, 0] - found.first[row], runs[:, 1] - runs[:, 0], runs[:, 2]]
        rows = pa.StructArray.from_arrays([pa.array(f) for f in fields], ["start", "length", "period"])
        offsets = np.searchsorted(row, np.arange(len(texts) + 1)).astype(np.int32)
        lists.append(pa.ListArray.from_arrays(pa.array(offsets), rows))
    return {"runs": joined(lists), "collapsed": joined(collapsed)}
