"""Align the tokens of two tokenizers by the places where both end one.

The ends of a batch's tokens are two ascending lists. Merging them is split into
pieces of equal work: a binary search along each diagonal of the merge finds how
far either list is used up there. All pieces then advance side by side, each
reporting the ends that both lists have.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmart.llm.arrays import Texts, text_slices
from reviewmart.llm.columns import add_columns, joined
from reviewmart.llm.tokens import byte_tokens, piece_tokens, ragged

#: Steps of the merge that one piece takes.
PIECE = 64
_B_BITS = np.uint64(32)


def shared_ends(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """Positions in two ascending arrays, without repeats, at which they hold equal numbers."""
    total = len(a) + len(b)
    diagonal = np.arange(0, total, piece)
    low, high = np.maximum(diagonal - len(b), 0), np.minimum(diagonal, len(a))
    while (open_ := low < high).any():
        middle = (low + high) >> 1
        after = open_ & (a[np.minimum(middle, len(a) - 1)] <= b[np.clip(diagonal - middle - 1, 0, len(b) - 1)])
        low, high = np.where(after, middle + 1, low), np.where(open_ & ~after, middle, high)
    i, j = low, diagonal - low
    beyond = np.iinfo(np.int64).max
    a, b = np.append(a, beyond), np.append(b, beyond)
    found = np.zeros((piece, len(diagonal)), bool)
    at = np.empty((piece, len(diagonal)), np.int64)
    for step in range(piece):
        x, y = a[i], b[j]
        np.equal(x, y, out=found[step])
        at[step] = i
        first = x <= y
        i = np.minimum(i + first, len(a) - 1)
        j = np.minimum(j + ~first, len(b) - 1)
    # The pieces' reports, one after another; past both ends, the last piece reports nothing.
    in_a = at.T[found.T]
    in_a = in_a[in_a < len(a) - 1]
    return in_a, np.searchsorted(b, a[in_a])


class Vocabulary:
    """The bytes that each token id stands for, and its number as text."""

    def __init__(self, tokens: list[bytes]):
        self.length = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self._first = np.cumsum(self.length) - self.length
        self._data = np.frombuffer(b"".join(tokens), np.uint8)
        digits = [str(i).encode() for i in range(len(tokens))]
        self.digits = np.array(digits).view(np.uint8).reshape(len(tokens), -1)
        self.n_digits = np.fromiter(map(len, digits), np.int64, len(digits))

    def spelled(self, ids: np.ndarray) -> np.ndarray:
        return self._data[ragged(self._first[ids], self.length[ids])]


def _wrong_texts(texts: Texts, ids: np.ndarray, first: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Which texts their tokens don't spell."""
    size = np.concatenate([[0], np.cumsum(vocabulary.length[ids])])[first]
    wrong = np.diff(size) != np.diff(texts.offsets)
    use = np.repeat(~wrong, np.diff(first))
    same_length = ragged(texts.offsets[:-1][~wrong], np.diff(texts.offsets)[~wrong])
    differs = same_length[vocabulary.spelled(ids[use]) != texts.data[same_length]]
    wrong[np.searchsorted(texts.offsets, differs, "right") - 1] = True
    return wrong


def _write_groups(a: np.ndarray, b: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray, last: np.ndarray,
                  words: tuple[Vocabulary, Vocabulary]) -> tuple[np.ndarray, np.ndarray]:
    """``a1,a2|b1;a3|b2`` as bytes, with the place after each group. ``ends_a`` and
    ``ends_b`` tell where groups end, and ``last`` which groups end a text."""
    n_a, n_b = np.diff(ends_a, prepend=-1), np.diff(ends_b, prepend=-1)
    place_a = np.arange(len(a)) + np.repeat(ends_b + 1 - n_b, n_a)
    place_b = np.arange(len(b)) + np.repeat(ends_a + 1, n_b)
    width = max(v.digits.shape[1] for v in words) + 1
    out, size = np.zeros((len(a) + len(b), width), np.uint8), np.empty(len(a) + len(b), np.int64)
    for ids, place, vocabulary in ((a, place_a, words[0]), (b, place_b, words[1])):
        out[place, : vocabulary.digits.shape[1]] = vocabulary.digits[ids]
        size[place] = vocabulary.n_digits[ids]
    mark = np.full(len(out), ord(","), np.uint8)
    mark[place_a[ends_a]], mark[place_b[ends_b]] = ord("|"), ord(";")
    mark[place_b[ends_b[last]]] = 0
    out[np.arange(len(out)), size] = mark
    shown = out != 0
    return out[shown], np.cumsum(shown.sum(axis=1))[place_b[ends_b]] if len(out) else size


def align_tokens(
    documents: DataFrame, byte_tokenizer: str, piece_tokenizer: str, text: str = "text"
) -> DataFrame:
    """Documents with how the tokens of two tokenizer files correspond.

    Both tokenizers take a text with a space before it, and strings of special
    tokens as plain text. Wherever a token of each ends, a group ends: the fewest
    tokens on either side that stand for the same bytes. Adds ``n_a``, ``n_b`` and
    ``n_groups``, the numbers of byte-level tokens, pieces and groups; ``groups``
    with their ids in the form ``a1,a2|b1;a3|b2,b3``; and ``links``, for every
    pair of tokens that end together the id of a times 2**32 plus that of b, as
    little-endian 64-bit integers.

    Texts that are null or empty have no tokens, nor have those that either
    tokenizer can't spell, such as texts that hold its mark for a space. Other
    columns stay; those with the name of a new one are replaced."""
    given = F.when(F.length(text) > 0, F.concat(F.lit(" "), text)).otherwise(F.lit(""))
    rows = documents.withColumn("_spaced", given)

    def compute() -> Callable[[pa.RecordBatch], dict[str, object]]:
        a, b = byte_tokens(byte_tokenizer, plain=True), piece_tokens(piece_tokenizer)
        words = Vocabulary(a.spellings()), Vocabulary(b.spellings())

        def align(batch: pa.RecordBatch) -> dict[str, object]:
            parts = [_align(texts, a, b, words) for texts in text_slices(batch.column("_spaced"), 1 << 18)]
            return {name: joined([part[name] for part in parts]) for name in ("n_a", "n_b", "n_groups", "groups", "links")}

        return align

    added = "n_a long, n_b long, n_groups long, groups string, links binary"
    return add_columns(rows, added, compute).drop("_spaced")


def _align(texts: Texts, table_a, table_b, words: tuple[Vocabulary, Vocabulary]) -> dict[str, pa.Array]:
    sides = [table.ids(texts) for table in (table_a, table_b)]
    wrong = np.any([_wrong_texts(texts, *side, v) for side, v in zip(sides, words, strict=True)], axis=0)
    ids, count, ends = [], [], []
    for (all_ids, first), vocabulary in zip(sides, words, strict=True):
        n = np.diff(first)
        ids.append(all_ids[np.repeat(~wrong, n)])
        count.append(np.where(wrong, 0, n))
        ends.append(np.cumsum(vocabulary.length[ids[-1]]))
    in_a, in_b = shared_ends(*ends) if len(ids[0]) else (np.empty(0, np.int64),) * 2
    until = np.searchsorted(in_a, np.cumsum(count[0]))  # groups up to each text's end
    groups = np.diff(until, prepend=0)
    data, after = _write_groups(*ids, in_a, in_b, until[groups > 0] - 1, words)
    offsets = np.concatenate([[0], after])[np.concatenate([[0], until])]
    links = ids[0][in_a].astype(np.uint64) << _B_BITS | ids[1][in_b]
    return {
        "n_a": pa.array(count[0]), "n_b": pa.array(count[1]), "n_groups": pa.array(groups),
        "groups": _cut(pa.large_string(), offsets, data).cast(pa.string()),
        "links": _cut(pa.large_binary(), 8 * np.concatenate([[0], until]), links.astype("<u8")).cast(pa.binary()),
    }


def _cut(kind: pa.DataType, offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(kind, len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)])


def _merge_counts(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, at = np.unique(np.concatenate([k for k, _ in found]), return_inverse=True)
    return keys, np.bincount(at, np.concatenate([n for _, n in found]), len(keys)).astype(np.int64)


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each pair of ids (``a``, ``b``) is linked in all documents, as ``n``.

    Of two tokens that end together, one's bytes end the other's. So there are at
    most as many pairs as both vocabularies together have bytes, some hundred
    thousand, whatever the corpus. Each task counts its links before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = (np.empty(0, np.uint64), np.empty(0, np.int64))
        for batch in batches:
            for texts in text_slices(batch.column(0), 1 << 23):
                keys, n = np.unique(texts.data.view("<u8"), return_counts=True)
                total = _merge_counts([total, (keys, n)])
        keys, n = total
        yield pa.RecordBatch.from_arrays(
            [pa.array((keys >> _B_BITS).astype(np.int32)), pa.array(keys.astype(np.uint32).astype(np.int32)), pa.array(n)],
            names=["a", "b", "n"],
        )

    return aligned.select("links").mapInArrow(count, "a int, b int, n long").groupBy("a", "b").agg(F.sum("n").alias("n"))


def score_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Aligned documents with ``n_links``; ``n_best``, how many of these links are
    the most frequent one of their piece, ties included; and ``count_sum``, the sum
    of their counts. The counts go to every task, as their number is bounded by
    the vocabularies."""
    table = counts.select("a", "b", "n").toArrow()
    a, b, n = (table.column(c).to_numpy().astype(np.int64) for c in ("a", "b", "n"))
    keys = a.astype(np.uint64) << _B_BITS | b.astype(np.uint64)
    most = np.zeros(int(b.max(initial=0)) + 1, np.int64)
    np.maximum.at(most, b, n)
    order = np.argsort(keys)
    shared = aligned.sparkSession.sparkContext.broadcast((keys[order], n[order], (n == most[b])[order]))

    def compute() -> Callable[[pa.RecordBatch], dict[str, object]]:
        keys, n, best = shared.value

        def score(batch: pa.RecordBatch) -> dict[str, object]:
            sizes, sums = [np.empty(0, np.int64)], [np.empty((2, 0), np.int64)]
            for texts in text_slices(batch.column("links"), 1 << 23):
                at = np.searchsorted(keys, texts.data.view("<u8"))
                first = texts.offsets // 8
                running = np.zeros((2, len(at) + 1), np.int64)
                np.cumsum([best[at], n[at]], axis=1, out=running[:, 1:])
                sizes.append(np.diff(first))
                sums.append(np.diff(running[:, first]))
            n_best, count_sum = np.concatenate(sums, axis=1)
            return {"n_links": np.concatenate(sizes), "n_best": n_best, "count_sum": count_sum}

        return score

    return add_columns(aligned, "n_links long, n_best long, count_sum long", compute)
