"""Find windows of text that occur more than once in a collection, without comparing documents in pairs.

Documents are dealt into blocks of bounded size. A method names the
fingerprints that stand for the windows of a text. They are compared across all
blocks in two rounds: a thin sample first, then every window that the sample
leaves in doubt. A block sends each fingerprint at most twice, however often it
holds it, so a passage that a third of all documents share is as cheap as any.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Protocol

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmart.llm.arrays import Texts, member, text_slices
from reviewmart.llm.exchange import pack_sorted, ranges_for, unpack_sorted
from reviewmart.workspace import checkpoint_root

BLOCK_BYTES = 8 << 20


class Method(Protocol):
    """How windows are fingerprinted; every function sees a slice of whole texts."""

    #: Fingerprints of the first round for each byte of text, to size the exchange.
    keys_per_byte: float

    #: Numbers in a fingerprint of the first round. The first of them meet in one task.
    width: int

    def sample(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprints of the first round, one in a row, with the text of each."""

    def doubtful(self, texts: Texts, shared: np.ndarray) -> np.ndarray:
        """Fingerprints of the second round, given the shared ones of the first."""

    def result(self, texts: Texts, shared: np.ndarray) -> dict[str, pa.Array]:
        """The columns of the result, given the shared fingerprints of both rounds."""

    def common(self, batches: list[np.ndarray]) -> np.ndarray:
        """What the blocks are told of these sorted fingerprints: numbers that stand
        in them. In the second round, those that occur more than once."""


def _rows(keys: np.ndarray, block: np.ndarray, ranges: int) -> pa.RecordBatch:
    """Fingerprints as one packed row for each range and block, each at most twice in a row."""
    order = np.lexsort((*keys.T[::-1], block))
    keys, block = keys[order], block[order]
    spare = np.zeros(len(keys), bool)
    spare[2:] = (keys[2:] == keys[:-2]).all(axis=1) & (block[2:] == block[:-2])
    keys, block = keys[~spare], block[~spare]
    part = (((keys[:, 0] >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)).astype(np.int64)
    start = np.flatnonzero((np.diff(part, prepend=-1) != 0) | (np.diff(block, prepend=-1) != 0))
    ends = np.append(start, len(keys))
    packed = pa.array([pack_sorted(keys[a:b]) for a, b in zip(ends[:-1], ends[1:], strict=True)], pa.binary())
    columns = [pa.array(part[start], pa.int32()), pa.array(block[start], pa.int32()), packed]
    return pa.RecordBatch.from_arrays(columns, names=["range", "block", "keys"])


_KEYS = "range int, block int, keys binary"


def _shared(rows: DataFrame, method: Method, width: int) -> DataFrame:
    """For each block, what the method tells of its fingerprints after comparing those of all blocks."""

    def compare(table: pa.Table) -> pa.Table:
        batches = [unpack_sorted(x, width) for x in table["keys"].to_pylist()]
        numbers = np.concatenate(batches).ravel()
        told = member(numbers, method.common(batches))
        ends = np.concatenate([[0], np.cumsum(told)])[np.cumsum([0, *(x.size for x in batches)])]
        kept = numbers[told]
        keys = [kept[a:b].tobytes() for a, b in zip(ends[:-1], ends[1:], strict=True)]
        result = pa.table({"block": table["block"], "keys": pa.array(keys, pa.binary())})
        return result.filter(pa.array(np.diff(ends) > 0))

    return rows.groupBy("range").applyInArrow(compare, "block int, keys binary").checkpoint()


def _keys(table: pa.Table) -> np.ndarray:
    return np.unique(np.frombuffer(b"".join(table["keys"].to_pylist()), np.uint64))


def repeated_windows(documents: DataFrame, doc_id: str, text: str, method: Method, added: str) -> DataFrame:
    """``doc_id`` with the columns ``added`` that ``method`` makes of each text."""
    spark = documents.sparkSession
    checkpoint_root(spark)
    texts = documents.select(F.col(doc_id).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-size // BLOCK_BYTES))
    ranges = ranges_for(int(size * method.keys_per_byte))
    texts = texts.withColumn("block", F.pmod(F.xxhash64("id", F.octet_length("text")), F.lit(blocks)).cast("int"))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, owners, held = [], [], 0
        for batch in batches:
            block = batch.column("block").to_numpy()
            for part in text_slices(batch.column("text")):
                found, row = method.sample(part)
                keys.append(found)
                owners.append(block[part.first_row + row])
                held += len(found)
            if held > 1_000_000:
                yield _rows(np.concatenate(keys), np.concatenate(owners), ranges)
                keys, owners, held = [], [], 0
        if held:
            yield _rows(np.concatenate(keys), np.concatenate(owners), ranges)

    def compress(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            packed = pa.array([pack(value.as_buffer()) for value in batch.column("text").cast(pa.binary())], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("id"), packed, batch.column("block")], names=batch.schema.names)

    def slices(packed: pa.ChunkedArray) -> Iterator[Texts]:
        unpack = zstandard.ZstdDecompressor().decompress
        row = 0
        for batch in packed.chunks:
            for at in range(0, len(batch), 256):
                some = pa.array([unpack(value.as_buffer()) for value in batch.slice(at, 256)], pa.large_binary())
                for part in text_slices(some):
                    part.first_row += row
                    yield part
                row += len(some)

    def doubtful(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        shared = _keys(right)
        found = [np.empty(0, np.uint64), *(method.doubtful(part, shared) for part in slices(left["text"]))]
        keys = np.concatenate(found)
        return pa.Table.from_batches([_rows(keys[:, None], np.full(len(keys), key[0].as_py()), ranges)])

    schema = f"id {texts.schema['id'].dataType.simpleString()}, {added}"

    def result(left: pa.Table, right: pa.Table) -> pa.Table:
        shared, parts = _keys(right), []
        ids = left["id"].combine_chunks()
        for part in slices(left["text"]):
            parts.append(pa.table({"id": ids.slice(part.first_row, len(part)), **method.result(part, shared)}))
        return pa.concat_tables(parts) if parts else pa.table({"id": ids})

    packed = texts.mapInArrow(compress, texts.select("id", F.col("text").cast("binary").alias("text"), "block").schema)
    first = _shared(texts.mapInArrow(sample, _KEYS), method, method.width)
    by_block = packed.groupBy("block")
    second = _shared(by_block.cogroup(first.groupBy("block")).applyInArrow(doubtful, _KEYS), method, 1)
    both = first.unionByName(second).groupBy("block")
    return by_block.cogroup(both).applyInArrow(result, schema).withColumnRenamed("id", doc_id)
