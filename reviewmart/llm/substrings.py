"""Remove byte strings that occur more than once, found with a family of sparse suffix arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from reviewmart.llm.arrays import Fingerprints, Texts, byte_codes, covered, member, mix, runs, whole_windows
from reviewmart.llm.columns import span_lists
from reviewmart.llm.repeats import repeated_windows


class SuffixIndex:
    """Sorted arrays of suffixes of which each is more than twice as long as the next.

    A suffix is ordered by the fingerprint of its leading bytes, which is all
    that a long match needs. A new batch is scanned against every array and then
    merged with those that aren't longer, so that n suffixes are merged
    log n times and lie in log n arrays."""

    def __init__(self):
        self.levels: list[np.ndarray] = []

    def add(self, batch: np.ndarray) -> np.ndarray:
        """Insert a sorted batch. Returns its suffixes that occur in it twice or were there before."""
        again = batch[1:][batch[1:] == batch[:-1]]
        batch = np.unique(batch)
        matches = [again, *(batch[member(batch, level)] for level in self.levels)]
        while self.levels and len(self.levels[-1]) <= 2 * len(batch):
            batch = np.union1d(self.levels.pop(), batch)
        self.levels.append(batch)
        return np.concatenate(matches)


class SampledSuffixes:
    """Suffixes start where a string of ``lead`` bytes has the least hash of a window.

    Equal windows choose the same string at the same offset, so every repeated
    window has a shared suffix. Neighbouring windows mostly choose the same one;
    such a run is first compared as a whole. Where every run with a suffix also
    occurs elsewhere as a whole, all its windows are repeated. Where some don't,
    the windows of all runs with that suffix are compared one by one."""

    keys_per_byte, width = 0.02, 2

    def __init__(self, window: int):
        self.window, self.lead = window, window // 2

    def _runs(self, texts: Texts):
        """Runs of windows with the same suffix: first and last start, the
        suffix's fingerprint and that of all bytes of the run."""
        prints, total = Fingerprints(byte_codes(texts.data)), len(texts.data)
        inside = whole_windows(texts.offsets, self.window, total)
        if not inside.any():
            none = np.empty(0, np.int64)
            return prints, none, none, none.astype(np.uint64), none.astype(np.uint64)
        grams, span, width = prints.grams(self.lead), 1, self.window - self.lead + 1
        # Half of the hash, then the position: of equal strings the first is chosen.
        least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
        while span < width:
            step = min(span, width - span)
            least = np.minimum(least[:-step], least[step:])
            span += step
        new = np.ones(len(least), bool)
        new[1:] = (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(least)) - 1
        first, last = first[inside[first]], last[inside[first]]
        # Least hashes are small numbers; mixed again they spread over all ranges.
        suffix = mix(grams[(least[first] & np.uint64(0xFFFFFFFF)).astype(np.int64)])
        return prints, first, last, suffix, mix(prints.spans(first, last + self.window) + np.uint64(1))

    def sample(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        _, first, _, suffix, whole = self._runs(texts)
        row = np.searchsorted(texts.offsets, first, "right") - 1
        return np.stack([suffix, whole], axis=1), row

    def _windows(self, texts: Texts, shared: np.ndarray):
        """Starts of windows that are repeated for sure, and of those in doubt, with fingerprints."""
        prints, first, last, suffix, whole = self._runs(texts)
        sure = member(whole, shared)
        doubt = member(suffix, shared)
        a, b = _steps(first[sure], last[sure]), _steps(first[doubt], last[doubt])
        return a, b, mix(prints.spans(b, b + self.window) + np.uint64(2))

    def doubtful(self, texts: Texts, shared: np.ndarray) -> np.ndarray:
        return self._windows(texts, shared)[2]

    def result(self, texts: Texts, shared: np.ndarray) -> dict[str, pa.Array]:
        sure, doubt, keys = self._windows(texts, shared)
        starts = np.concatenate([sure, doubt[member(keys, shared)]])
        removed = covered(starts, self.window, len(texts.data))
        a, b = runs(removed, texts.offsets)
        row = np.searchsorted(texts.offsets, a, "right") - 1
        kept, ends = texts.data[~removed], np.concatenate([[0], np.cumsum(~removed)])[texts.offsets]
        return {
            "n_bytes": pa.array(np.diff(texts.offsets)),
            "removed": span_lists(row, a - texts.offsets[row], b - texts.offsets[row], len(texts)),
            "kept": pa.Array.from_buffers(
                pa.binary(), len(texts), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(kept))]
            ),
        }

    def common(self, batches: list[np.ndarray]) -> np.ndarray:
        index = SuffixIndex()
        again = np.unique(np.concatenate([index.add(batch[:, 0]) for batch in batches]))
        if batches[0].shape[1] == 1:
            return again
        found = np.concatenate(batches)
        found = found[member(found[:, 0], again)]
        _, at, times = np.unique(found[:, 1], return_inverse=True, return_counts=True)
        mixed = np.unique(found[times[at] == 1, 0])
        return np.union1d(mixed, found[~member(found[:, 0], mixed), 1])


def _steps(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """All whole numbers from each first to its last."""
    size = last - first + 1
    before = np.cumsum(size) - size
    return np.arange(size.sum()) + np.repeat(first - before, size)


def remove_repeated_substrings(
    documents: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = 200
) -> DataFrame:
    """Documents without the bytes of strings that occur more than once.

    A byte of the UTF-8 text goes when a string of ``length`` bytes that covers it
    also starts anywhere else, in the same document or another. All copies go,
    overlapping ones too, and strings are judged on the input. Returns ``doc_id``,
    ``n_bytes``, ``removed`` (byte spans, end exclusive) and ``kept``, the other
    bytes, which may begin or end inside a character. Null texts count as empty."""
    added = "n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return repeated_windows(documents, doc_id, text, SampledSuffixes(length), added)
