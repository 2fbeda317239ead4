"""Find benchmark passages in training documents by winnowed word fingerprints."""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmart.llm.arrays import (
    ALPHANUMERIC,
    Fingerprints,
    covered,
    member,
    runs,
    text_slices,
    whole_windows,
    words,
)
from reviewmart.llm.columns import add_columns, joined, span_lists
from reviewmart.workspace import checkpoint_root

GRAM = 5
ADDED = "n_words long, hit_spans array<struct<start: long, end: long>>, item_ids array<string>"


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` consecutive values."""
    span, least = 1, values
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    return least


def _window_minima(prints: Fingerprints, window: int) -> np.ndarray:
    return _sliding_minimum(prints.grams(GRAM), window - GRAM + 1)


class BenchmarkIndex:
    """Fingerprints of a block of benchmark items.

    ``minima`` has the least word-gram hash of every window of ``window`` words.
    ``windows`` maps each length (shorter items are one whole window) to the
    sorted window hashes and, beside them, the positions of their items."""

    def __init__(self, ids: list[str | None], texts: pa.Array, window: int):
        self.ids, self.window = ids, window
        minima, hashes = [np.empty(0, np.uint64)], {}
        for part in text_slices(texts):
            found = words(part, ALPHANUMERIC, lower=True)
            prints, counts = Fingerprints(found.codes), np.diff(found.first)
            for length in np.unique(np.minimum(counts[counts > 0], window)).tolist():
                inside = whole_windows(found.first, length, len(found.codes))
                start = np.flatnonzero(inside)
                item = np.searchsorted(found.first, start, "right") - 1
                own = counts[item] >= window if length == window else counts[item] == length
                start, item = start[own], item[own]
                hashes.setdefault(length, []).append((prints.spans(start, start + length), item + part.first_row))
                if length == window:
                    minima.append(_window_minima(prints, window)[start])
        self.minima = np.unique(np.concatenate(minima))
        self.windows = {}
        for length, parts in hashes.items():
            keys, items = (np.concatenate(x) for x in zip(*parts, strict=True))
            order = np.argsort(keys, kind="stable")
            self.windows[length] = keys[order], items[order]

    def items_of(self, length: int, key: np.uint64) -> set[str]:
        keys, items = self.windows[length]
        found = items[np.searchsorted(keys, key) : np.searchsorted(keys, key, "right")]
        return {self.ids[i] for i in found.tolist() if self.ids[i] is not None}

    def hits(self, prints: Fingerprints, first: np.ndarray, total: int) -> dict[int, np.ndarray]:
        """Starts of the document windows that equal an item's window, by length.
        Windows of full length are compared only where their winnowed
        fingerprint is one of the benchmark's."""
        found = {}
        for length, (keys, _) in self.windows.items():
            start = np.flatnonzero(whole_windows(first, length, total))
            if length == self.window and len(start):
                start = start[member(_window_minima(prints, length)[start], self.minima)]
            found[length] = start[member(prints.spans(start, start + length), keys)]
        return found


def mark_benchmark_overlap(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 13,
    one_in: int = 20,
    block_words: int = 5_000_000,
) -> DataFrame:
    """Documents with the benchmark items they repeat.

    Words are runs of ASCII letters and digits and of all characters beyond
    ASCII, with A-Z lower-cased. A document word is hit when it lies in
    ``window`` consecutive words that also stand in an item, or in a whole item
    shorter than that. Each window is represented by its least five-word hash
    (winnowing), so every shared window has a shared fingerprint; windows with
    one are then compared in full.

    Adds ``n_words``, ``hit_spans`` (word positions, end exclusive), ``n_hit``,
    ``item_ids`` (distinct, sorted as strings) and ``contaminated``: at least one
    word in ``one_in`` is hit, and not none. Texts that are null or hold no
    words are never hit. Items without an id hit words but are not listed.

    The benchmark is read in blocks of about ``block_words`` words, each small
    enough to send to every executor, and the documents pass by each block."""
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text"))
    size = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = max(1, math.ceil(size / 6 / block_words))
    items = items.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(blocks)))
    checkpoint_root(documents.sparkSession)
    marked = documents
    for block in range(blocks):
        rows = items.where(F.col("block") == block).toArrow()
        index = BenchmarkIndex(rows["id"].to_pylist(), rows["text"], window)
        shared = documents.sparkSession.sparkContext.broadcast(index)
        marked = add_columns(marked, ADDED, _marker(shared, text, add=block > 0))
        if blocks > 1:
            marked = marked.checkpoint()
    marked = marked.withColumn("n_hit", F.expr("aggregate(hit_spans, 0L, (n, s) -> n + s.end - s.start)"))
    return marked.withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * one_in >= F.col("n_words")))


def _marker(shared: Broadcast, text: str, add: bool) -> Callable:
    """Marks the hits of one benchmark block, on top of those marked before if ``add``."""

    def mark(batch: pa.RecordBatch) -> dict[str, object]:
        index, n_words, spans, ids = shared.value, [], [], []
        for texts in text_slices(batch.column(text)):
            found = words(texts, ALPHANUMERIC, lower=True)
            prints, total = Fingerprints(found.codes), len(found.codes)
            hit, items = np.zeros(total, bool), [set() for _ in range(len(texts))]
            for length, start in index.hits(prints, found.first, total).items():
                hit |= covered(start, length, total)
                row = np.searchsorted(found.first, start, "right") - 1
                for r, key in np.unique(np.stack([row.astype(np.uint64), prints.spans(start, start + length)]), axis=1).T:
                    items[int(r)].update(index.items_of(length, key))
            if add:
                for r in range(len(texts)):
                    row = texts.first_row + r
                    items[r].update(batch.column("item_ids")[row].as_py())
                    for span in batch.column("hit_spans")[row].as_py():
                        hit[found.first[r] + span["start"] : found.first[r] + span["end"]] = True
            start, end = runs(hit, found.first)
            row = np.searchsorted(found.first, start, "right") - 1
            n_words.append(np.diff(found.first))
            spans.append(span_lists(row, start - found.first[row], end - found.first[row], len(texts)))
            ids.extend(sorted(i) for i in items)
        return {"n_words": np.concatenate(n_words or [[]]), "hit_spans": joined(spans), "item_ids": ids}

    return lambda: mark
