"""Pack tokenised documents into as few fixed-length training sequences as possible."""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reviewmart.llm.arrays import text_slices
from reviewmart.llm.columns import add_columns, lots
from reviewmart.llm.tokens import byte_tokens, ragged
from reviewmart.workspace import checkpoint_root

def _fillings(room: int, counts: np.ndarray) -> Iterator[tuple[int, ...] | None]:
    """Every undominated filling of ``room`` with lengths that are left, fullest
    first, and of equally full ones those with the largest lengths first. A
    filling is dominated if one of its lengths, or an empty place, has room for
    a larger length that is left. None stands for each of those, so that the
    caller can stop in a long run of them."""
    lengths = np.flatnonzero(counts[: room + 1]).tolist()
    left = {n: int(counts[n]) for n in lengths}
    sums = [1]  # bit n of sums[i] tells whether some of lengths[:i] add up to n
    for n in lengths:
        reached, rest, step = sums[-1], min(left[n], room // n), 1
        while rest:
            step = min(step, rest)
            reached |= reached << step * n
            rest, step = rest - step, 2 * step
        sums.append(reached & (2 << room) - 1)

    def exactly(total: int, among: int) -> Iterator[tuple[int, ...]]:
        if not total:
            yield ()
        at = min(among, bisect_right(lengths, total))
        while total and at and sums[at] >> total & 1:
            at -= 1
            n = lengths[at]
            for times in range(min(left[n], total // n), 0, -1):
                if sums[at] >> total - times * n & 1:
                    for rest in exactly(total - times * n, at):
                        yield (n,) * times + rest

    for total in range(room, -1, -1):
        if sums[-1] >> total & 1:
            for filling in exactly(total, len(lengths)):
                larger = (m for n in {0, *filling} for m in range(n + 1, n + room - total + 1))
                yield None if any(left.get(m, 0) > filling.count(m) for m in larger) else filling


def _options(top: int, size: int, counts: np.ndarray) -> Iterator[tuple[tuple[int, ...], int]]:
    """Patterns with the length ``top``, each as often as possible, then half as
    often, down to once. Dominated ones come as an empty pattern, 0 times."""
    left = counts.copy()
    left[top] -= 1
    for filling in _fillings(size - top, left):
        if filling is None:
            yield (), 0
            continue
        pattern = (top, *filling)
        times = min(int(counts[length]) // n for length, n in Counter(pattern).items())
        while times:
            yield pattern, times
            times //= 2


def best_fit(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """Fill bins as ``best_packing`` does, by putting each item, largest first,
    into the fullest bin that has room for it. Equal items and bins go together."""
    size = len(counts) - 1
    bins: dict[int, list[tuple[tuple[int, ...], int]]] = {size: []}  # by room left
    for length in np.flatnonzero(counts[1:])[::-1] + 1:
        length, items = int(length), int(counts[length])
        while items:
            room = min((r for r, some in bins.items() if r >= length and some), default=size)
            pattern, times = bins[room].pop() if bins[room] else ((), items)
            each = min(room // length, items)
            filled = min(times, items // each)
            if times > filled and pattern:
                bins[room].append((pattern, times - filled))
            bins.setdefault(room - each * length, []).append((pattern + (length,) * each, filled))
            items -= filled * each
    return [some for group in bins.values() for some in group]


def best_packing(counts: np.ndarray, nodes: int = 20_000) -> list[tuple[tuple[int, ...], int]]:
    """Fill bins of ``len(counts) - 1`` with ``counts[n]`` items of each length n.

    Returns patterns of lengths and how many bins have each. This is bin
    completion, a branch-and-bound search: the largest item left gets each of its
    undominated fillings in turn, fullest first. The best solution so far is at
    first a best-fit packing, so the result never needs more bins than that. A
    branch ends when its waste leaves no room for a better solution. The search
    stops when the best one meets the lower bound, or after ``nodes`` steps; only
    then may a better one be missed. Equal bins are filled together, so the work
    depends on the number of different lengths and not on that of items."""
    size = len(counts) - 1
    total = int((counts * np.arange(size + 1)).sum())
    bound = max(-(-total // size), int(counts[size // 2 + 1 :].sum()))
    left = counts.astype(np.int64)
    left[0] = 0
    best = best_fit(left)
    fewest = sum(times for _, times in best)
    chosen: list[tuple[tuple[int, ...], int]] = []
    choices: list[Iterator[tuple[tuple[int, ...], int]]] = []
    bins = waste = 0
    while True:
        present = np.flatnonzero(left)
        if not len(present) and bins < fewest:
            best, fewest = list(chosen), bins
        if fewest <= bound or nodes <= 0:
            return best
        if len(present) and waste <= (fewest - 1) * size - total:
            choices.append(_options(int(present[-1]), size, left))
        else:
            choices.append(iter(()))
        while not (option := next(choices[-1], None)) or not option[1]:
            if option:
                nodes -= 1
                if nodes <= 0:
                    return best
                continue
            choices.pop()
            if not choices:
                return best
            pattern, times = chosen.pop()
            for length in pattern:
                left[length] += times
            bins -= times
            waste -= times * (size - sum(pattern))
        pattern, times = option
        for length in pattern:
            left[length] -= times
        chosen.append(option)
        bins += times
        waste += times * (size - sum(pattern))
        nodes -= 1


def token_pieces(
    documents: DataFrame, tokenizer: str, doc_id: str = "doc_id", text: str = "text", length: int = 1024,
    end_id: int = 2, keep_ids: bool = False,
) -> DataFrame:
    """Documents as pieces of at most ``length`` tokens, each document ended by ``end_id``.

    Only longer documents are cut, and only their first piece is shorter than
    ``length``. Null texts count as empty and give the end token alone. ``start``
    is the piece's place in its document and ``ids_crc32`` a checksum of its ids
    as little-endian 32-bit integers; ``keep_ids`` adds these as ``ids``. ``_part``
    and ``_rank`` number pieces of equal length within each task."""
    kind = documents.schema[doc_id].dataType.simpleString()
    schema = f"`{doc_id}` {kind}, piece int, start long, length int, ids_crc32 long, _part int, _rank long"
    schema += ", ids binary" if keep_ids else ""
    names = StructType.fromDDL(schema).names

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, part, seen = byte_tokens(tokenizer), TaskContext.get().partitionId(), np.zeros(length + 1, np.int64)
        for batch in lots(batches):
            for texts in text_slices(batch.column(1)):
                ids, first = table.ids(texts)
                ids = np.insert(ids, first[1:], end_id).astype("<u4")
                first = first + np.arange(len(first))
                total = np.diff(first)
                pieces = -(-total // length)
                owner = np.repeat(np.arange(len(texts)), pieces)
                piece = ragged(np.zeros_like(pieces), pieces)
                stop = total[owner] - (pieces[owner] - 1 - piece) * length
                start = np.maximum(stop - length, 0)
                size, base = stop - start, first[owner]
                order = np.argsort(size, kind="stable")
                rank = np.empty_like(order)
                rank[order] = np.arange(len(order)) - np.searchsorted(size[order], size[order])
                rank += seen[size]
                seen += np.bincount(size, minlength=length + 1)
                raw = memoryview(ids.tobytes())
                chunks = [raw[4 * a : 4 * b] for a, b in zip((base + start).tolist(), (base + stop).tolist(), strict=True)]
                columns = [
                    batch.column(0).take(pa.array(texts.first_row + owner)), pa.array(piece, pa.int32()), pa.array(start),
                    pa.array(size, pa.int32()), pa.array(map(zlib.crc32, chunks), pa.int64()),
                    pa.array(np.full(len(size), part, np.int32)), pa.array(rank),
                ]
                columns += [pa.array(map(bytes, chunks), pa.binary())] if keep_ids else []
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return documents.select(doc_id, text).mapInArrow(cut, schema)


def pack(pieces: DataFrame, length: int = 1024) -> DataFrame:
    """Pieces with the ``sequence_id`` and ``offset`` they get in as few sequences
    of ``length`` tokens as the search finds.

    Only the number of pieces of each length goes to the driver, which returns
    bin patterns. Each piece then finds its place by its rank among the pieces
    of its length. Ranks are summed up from those within each task, so no
    task sees all pieces of one length."""
    spark = pieces.sparkSession
    checkpoint_root(spark)
    pieces = pieces.checkpoint()
    parts = pieces.groupBy("length", "_part").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    counts = np.zeros(length + 1, np.int64)
    for row in parts.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row["length"]] = row["n"]
    places, sequence, used = [], 0, np.zeros(length + 1, np.int64)
    for pattern, times in best_packing(counts):
        offset = 0
        for n in pattern:
            places.append((n, used[n], sequence, offset))
            used[n] += times
            offset += n
        sequence += times
    table = np.array(sorted(places), np.int64).reshape(-1, 4)
    shared = spark.sparkContext.broadcast((table[:, 0] << 48 | table[:, 1], table))
    before = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    ahead = parts.select("length", "_part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_before"))
    ranked = pieces.join(ahead, ["length", "_part"]).withColumn("_rank", F.col("_rank") + F.col("_before"))

    def place(batch: pa.RecordBatch) -> dict[str, object]:
        keys, rows = shared.value
        size, rank = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("length", "_rank"))
        found = rows[np.searchsorted(keys, size << 48 | rank, "right") - 1]
        return {"sequence_id": found[:, 2] + rank - found[:, 1], "offset": found[:, 3]}

    placed = add_columns(ranked, "sequence_id long, offset long", lambda: place)
    return placed.drop("_part", "_rank", "_before")
