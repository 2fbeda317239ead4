"""Near-duplicate vectors by sorted random projections."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmart.operators.graph import connected_components
from reviewmart.workspace import checkpoint_root

#: Vectors of a component that one task compares with one another.
BLOCK = 256


def _codes(passes: int, seed: int):
    """A row for each vector and pass: on which side of 64 random planes it lies, as sortable bytes."""

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("vector").to_pylist()
            size = np.array([len(v) for v in vectors])
            for n in np.unique(size).tolist():
                at = np.flatnonzero(size == n)
                matrix = np.frombuffer(b"".join(vectors[i] for i in at), np.float64).reshape(len(at), -1)
                planes = np.random.default_rng((seed, n)).standard_normal((matrix.shape[1], 64 * passes))
                bits = np.packbits(matrix @ planes > 0, axis=1)
                rows = batch.take(pa.array(at))
                for p in range(passes):
                    codes = pa.array([x.tobytes() for x in bits[:, 8 * p : 8 * p + 8]], pa.binary())
                    turn = pa.array(np.full(len(at), p), pa.int32())
                    yield pa.RecordBatch.from_arrays(
                        [turn, codes, rows.column("id"), rows.column("vector")], names=["pass", "code", "id", "vector"]
                    )

    return code


def _unit(packed: list[bytes]) -> np.ndarray:
    matrix = np.frombuffer(b"".join(packed), np.float64).reshape(len(packed), -1)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def passes_needed(count: int, cosine: float, window: int, recall: float) -> int:
    """In how many passes a pair with just ``cosine`` meets with a chance of ``recall``.

    A random plane leaves both vectors on one side with a chance of ``alike``. They
    meet where they agree on as many planes as it takes to tell all but ``window``
    of ``count`` evenly spread vectors apart."""
    alike = 1 - np.arccos(np.clip(cosine, -1, 1)) / np.pi
    met = alike ** max(0.0, np.log2(max(count, 1) / window))
    return 1 if met >= recall else int(np.ceil(np.log1p(-recall) / np.log1p(-met)))


def _linked(rows: pa.Table | pa.RecordBatch, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Of rows compared with one another within their pass: each id that has
    links, with the smallest id that links reach from it. Ids that are the
    smallest themselves are left out."""
    vectors, ids, turn = rows["vector"].to_pylist(), rows["id"].to_numpy(), rows["pass"].to_numpy()
    size, found = np.array([len(v) for v in vectors]), [np.empty((2, 0), np.int64)]
    for n in np.unique(size).tolist():
        at = np.flatnonzero(size == n)
        unit = _unit([vectors[i] for i in at])
        near = (unit @ unit.T >= cosine) & (turn[at][:, None] == turn[at])
        np.fill_diagonal(near, False)
        some = np.flatnonzero(near.any(axis=1))
        near, own = near[np.ix_(some, some)], ids[at[some]]
        np.fill_diagonal(near, True)
        least, before = own, None
        while before is None or (least != before).any():
            before = least
            least = np.where(near, before, np.iinfo(np.int64).max).min(axis=1, initial=np.iinfo(np.int64).max)
        found.append(np.stack([least, own])[:, least != own])
    return tuple(np.concatenate(found, axis=1))


_MET = "a long, b long, part int, place long, pass int, id long, vector binary"
_MET_NAMES = [column.split()[0] for column in _MET.split(", ")]


def _neighbours(window: int, cosine: float):
    """Links between rows at most ``window`` apart in a partition, as ``a`` and
    ``b``. The first and last ``window`` rows follow with their place in it."""

    def edge(rows: pa.RecordBatch, start: int, part: int) -> pa.RecordBatch:
        none, n = pa.nulls(len(rows), pa.int64()), len(rows)
        place = pa.array(np.arange(start, start + n), pa.int64())
        columns = [none, none, pa.array(np.full(n, part), pa.int32()), place]
        return pa.RecordBatch.from_arrays([*columns, *(rows.column(c) for c in _MET_NAMES[4:])], names=_MET_NAMES)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, last, seen = TaskContext.get().partitionId(), None, 0
        for batch in batches:
            if seen < window:
                yield edge(batch.slice(0, window - seen), seen, part)
            seen += len(batch)
            rows = batch if last is None else pa.concat_batches([last, batch])
            starts = range(0, max(1, len(rows) - window), window)
            a, b = np.concatenate([_linked(rows.slice(at, 2 * window), cosine) for at in starts], axis=1)
            rest = [pa.nulls(len(a), kind) for kind in (pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.binary())]
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), *rest], names=_MET_NAMES)
            last = rows.slice(max(0, len(rows) - window))
        if seen > window:
            last = last.slice(max(0, 2 * window - seen))
            yield edge(last, seen - len(last), part)

    return compare


def _links_across(met: DataFrame, window: int, cosine: float) -> DataFrame:
    """Links between rows at most ``window`` apart that lie in different partitions."""
    edges = met.where(F.col("part").isNotNull())
    rows_of = {r["part"]: r["n"] for r in edges.groupBy("part").agg((F.max("place") + 1).alias("n")).collect()}
    first = np.concatenate([[0], np.cumsum([rows_of.get(p, 0) for p in range(max(rows_of, default=-1) + 1)])]).astype(int)
    borders = np.unique(first)[1:-1]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            place = first[batch.column("part").to_numpy()] + batch.column("place").to_numpy()
            low, high = (np.searchsorted(borders, place + side, "right") for side in (-window, window))
            rows = batch.take(pa.array(np.repeat(np.arange(len(batch)), high - low)))
            border = np.concatenate([np.empty(0, np.int64), *map(np.arange, low, high)])
            columns = [pa.array(border, pa.int64()), *(rows.column(c) for c in ("pass", "id", "vector"))]
            yield pa.RecordBatch.from_arrays(columns, names=["border", "pass", "id", "vector"])

    def compare(rows: pa.Table) -> pa.Table:
        return pa.table(dict(zip("ab", _linked(rows, cosine), strict=True)))

    dealt = edges.select("part", "place", "pass", "id", "vector").mapInArrow(deal, "border long, pass int, id long, vector binary")
    return dealt.groupBy("border").applyInArrow(compare, "a long, b long")


def _count_links(cosine: float):
    """Of two blocks of a component, for each vector how many rows of the other block are linked with it."""

    def count(table: pa.Table) -> pa.Table:
        block, copies, ids = table["own"].to_numpy(), table["copies"].to_numpy(), table["id"].to_numpy()
        a, b = table["a"][0].as_py(), table["b"][0].as_py()
        unit = _unit(table["vector"].to_pylist())
        linked = unit @ unit.T >= cosine
        linked &= (block[:, None] != block) if a != b else True
        np.fill_diagonal(linked, False)
        return pa.table({"id": ids, "n": linked @ copies})

    return count


def similar_vectors(
    vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding", cosine: float = 0.9,
    recall: float = 0.99, window: int = 256, seed: int = 11,
) -> DataFrame:
    """Vectors with their near duplicates: links join pairs with at least ``cosine``.

    Returns ``vec_id``, ``n_links``, ``component_id`` (the smallest id reachable by
    links, its own included) and ``kept``, true for one vector of each component.
    Vectors that are null or empty, hold null, infinite or NaN values or only
    zeros, and rows without an id, link with nothing.

    Equal vectors count once. In each pass vectors are sorted by the sides of
    random planes on which they lie, and each is compared with the next
    ``window``. There are as many passes as it takes for a pair with just
    ``cosine`` to meet with a chance of ``recall``, so more for larger tables.
    Links of all passes make components, and within a component all pairs are
    compared, block by block, so that a large group loses no link to the bounded
    windows. Each link is verified in double precision. A link is missed only
    where no pass connects its two components. That happens more often than
    ``recall`` says where many vectors crowd together without being linked."""
    spark = vectors.sparkSession
    checkpoint_root(spark)
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(embedding).cast("array<double>").alias("v"))
    odd = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    good = F.col("id").isNotNull() & F.col("v").isNotNull() & ~F.coalesce(odd, F.lit(True))
    good &= F.exists("v", lambda x: x != 0)
    rows = rows.withColumns({
        "good": F.coalesce(good, F.lit(False)), "one": F.xxhash64("v"), "two": F.xxhash64(F.lit("again"), "v")
    })
    usable = rows.where("good")
    equal = usable.groupBy("one", "two").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")).checkpoint()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            packed = [np.array(v, np.float64).tobytes() for v in batch.column("v").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(packed, pa.binary())], names=["id", "vector"])

    chosen = usable.join(equal.select(F.col("first").alias("id")), "id", "left_semi").dropDuplicates(["id"])
    chosen = chosen.select("id", "v").mapInArrow(pack, "id long, vector binary").checkpoint()
    passes = passes_needed(chosen.count(), cosine, window, recall)
    coded = chosen.mapInArrow(_codes(passes, seed), "pass int, code binary, id long, vector binary")
    order = [F.length("vector"), "pass", "code", "id"]
    ordered = coded.repartitionByRange(*order).sortWithinPartitions(*order).drop("code")
    met = ordered.mapInArrow(_neighbours(window, cosine), _MET).checkpoint()
    links = met.where(F.col("a").isNotNull()).select("a", "b").unionByName(_links_across(met, window, cosine)).distinct()
    groups = connected_components(links, "a", "b").select(F.col("user_id").alias("id"), "component").checkpoint()

    size = groups.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks")).checkpoint()
    copies = equal.select(F.col("first").alias("id"), "copies")
    members = groups.join(size, "component").join(copies, "id").join(chosen, "id")
    members = members.withColumn("own", F.expr("cast(pmod(xxhash64(id), blocks) as int)"))
    members = members.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    pairs = members.withColumns({"a": F.least("own", "other"), "b": F.greatest("own", "other")})
    counted = pairs.groupBy("component", "a", "b").applyInArrow(_count_links(cosine), "id long, n long")
    counted = counted.groupBy("id").agg(F.sum("n").alias("n"))
    summary = copies.join(counted, "id", "left").join(groups, "id", "left").select(
        F.col("id").alias("first"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    )
    summary = equal.join(summary, "first").select("one", "two", F.lit(True).alias("good"), "n_links", "component_id")
    joined = rows.drop("v").join(summary.checkpoint(), ["one", "two", "good"], "left")
    component = F.coalesce("component_id", "id")
    return joined.select(
        F.col("id").alias(vec_id), F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component.alias("component_id"), (F.col("id") == component).alias("kept"),
    )
