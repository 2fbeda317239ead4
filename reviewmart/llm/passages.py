"""Remove passages of words that occur more than once, found by difference-cover anchors."""

from __future__ import annotations

from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reviewmart.llm.arrays import WHITESPACE, Fingerprints, Texts, covered, member, runs, whole_windows, words
from reviewmart.llm.columns import span_lists
from reviewmart.llm.repeats import repeated_windows

#: Every difference modulo 21 is one between two of these.
PERIOD, COVER = 21, (0, 1, 4, 14, 16)


class CoverAnchors:
    """Anchors are word strings at positions that lie in the cover modulo the period.

    For any two places of a window there is an offset below the period that takes
    both to the cover. An anchor short enough to fit behind it lies inside the
    window in both places, so every repeated window holds a shared anchor."""

    width = 1

    def __init__(self, window: int):
        if window <= PERIOD:
            raise ValueError(f"a window has more than {PERIOD} words")
        self.window, self.anchor = window, window - PERIOD + 1
        self.keys_per_byte = len(COVER) / PERIOD / 6

    def _anchors(self, texts: Texts):
        found = words(texts, WHITESPACE, lower=False)
        prints, total = Fingerprints(found.codes), len(found.codes)
        count = np.diff(found.first)
        place = np.arange(total) - np.repeat(found.first[:-1], count)
        use = np.isin(place % PERIOD, COVER) & (np.repeat(count, count) >= self.window)
        inside = whole_windows(found.first, self.anchor, total)
        start = np.flatnonzero(use[: len(inside)] & inside)
        return found, prints, start

    def sample(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        found, prints, start = self._anchors(texts)
        return prints.spans(start, start + self.anchor)[:, None], np.searchsorted(found.first, start, "right") - 1

    def _windows(self, texts: Texts, shared: np.ndarray):
        """Windows that hold a shared anchor, and their fingerprints."""
        found, prints, start = self._anchors(texts)
        held = np.zeros(len(found.codes) + 1, np.int64)
        held[1:][start[member(prints.spans(start, start + self.anchor), shared)]] = 1
        held = np.cumsum(held)
        inside = whole_windows(found.first, self.window, len(found.codes))
        n = len(inside)
        start = np.flatnonzero(inside & (held[PERIOD : PERIOD + n] > held[:n]))
        return found, start, prints.spans(start, start + self.window)

    def doubtful(self, texts: Texts, shared: np.ndarray) -> np.ndarray:
        return self._windows(texts, shared)[2]

    def result(self, texts: Texts, shared: np.ndarray) -> dict[str, pa.Array]:
        found, start, keys = self._windows(texts, shared)
        removed = covered(start[member(keys, shared)], self.window, len(found.codes))
        a, b = runs(removed, found.first)
        row = np.searchsorted(found.first, a, "right") - 1
        data, keep, kept = texts.data.tobytes(), (~removed).tolist(), []
        first, offsets = found.first.tolist(), texts.offsets.tolist()
        for i in range(len(texts)):
            kept.append(b" ".join(compress(data[offsets[i] : offsets[i + 1]].split(), keep[first[i] : first[i + 1]])))
        return {
            "n_words": pa.array(np.diff(found.first)),
            "removed": span_lists(row, a - found.first[row], b - found.first[row], len(texts)),
            "kept": pa.array(kept, pa.binary()).cast(pa.string()),
        }

    def common(self, batches: list[np.ndarray]) -> np.ndarray:
        keys, times = np.unique(np.concatenate(batches), return_counts=True)
        return keys[times > 1]


def remove_repeated_passages(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", window: int = 35
) -> DataFrame:
    """Documents without the words of passages that occur more than once.

    A word goes when it lies in ``window`` consecutive words of its document
    whose sequence also starts anywhere else, in the same document or another.
    All copies go, and passages are judged on the input. Words are runs of
    characters other than ASCII white space. Returns ``doc_id``, ``n_words``,
    ``removed`` (spans of word positions, end exclusive) and ``kept``, the other
    words joined by single spaces. Null texts have no words."""
    added = "n_words long, removed array<struct<start: long, end: long>>, kept string"
    return repeated_windows(documents, doc_id, text, CoverAnchors(window), added)
