"""Store token ids as equal-length sequences in Arrow stream files.

A file maps into memory as it is: its ids and masks lie in fixed-size lists, so
sequence i is a view at a known place, without decoding or copying.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, DataSourceReader, InputPartition, WriterCommitMessage
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, LongType, StructType

from reviewmart.llm.arrays import text_slices
from reviewmart.llm.columns import lots
from reviewmart.llm.storage import file_system
from reviewmart.llm.tokens import byte_tokens

_MANIFEST = "manifest.json"
_BATCH_TOKENS = 1 << 20


@dataclass
class WrittenFile(WriterCommitMessage):
    """What a task wrote, and its place among the tasks."""

    part: int
    name: str
    tokens: int


@dataclass
class TokenFile(InputPartition):
    """A file, and the number of tokens in those before it."""

    path: str
    start: int


class SequenceWriter(DataSourceArrowWriter):
    """Writes the documents of each task to a file of their own. Files that a task
    left behind when it failed aren't in the manifest, and so never read."""

    def __init__(self, options: dict[str, str], schema: StructType):
        self.folder, self.tokenizer = options["path"].rstrip("/"), options["tokenizer"]
        self.length, self.end_id = int(options["length"]), int(options["end_id"])
        self.doc_id = StructType([schema.fields[0]])

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFile:
        name = f"part-{TaskContext.get().partitionId():06d}-{uuid.uuid4().hex}.arrows"
        system, path = file_system(f"{self.folder}/{name}")
        table, length = byte_tokens(self.tokenizer), self.length
        id_type = pa.uint16() if table.size <= 1 << 16 else pa.uint32()
        doc_type = to_arrow_schema(self.doc_id).field(0).type
        schema = pa.schema({
            "ids": pa.list_(id_type, length), "mask": pa.list_(pa.bool_(), length), "documents": pa.list_(doc_type),
            "ends": pa.list_(pa.int32()),
        })
        ids, ends, documents = np.empty(0, id_type.to_pandas_dtype()), np.empty(0, np.int64), []
        tokens = 0

        def rows(n: int) -> pa.RecordBatch:
            """The first n sequences of what is held, each with the documents that end in it."""
            nonlocal ids, ends, documents
            size = n * length
            here, shown = np.pad(ids[:size], (0, max(0, size - len(ids)))), np.arange(size) < len(ids)
            until = np.searchsorted(ends, np.arange(n + 1) * length, "right").astype(np.int32)
            held = pa.concat_arrays(documents) if documents else pa.array([], doc_type)
            done = ends[: until[-1]]
            columns = [
                pa.FixedSizeListArray.from_arrays(pa.array(here), length),
                pa.FixedSizeListArray.from_arrays(pa.array(shown), length),
                pa.ListArray.from_arrays(pa.array(until), held.slice(0, len(done))),
                pa.ListArray.from_arrays(pa.array(until), pa.array(((done - 1) % length + 1).astype(np.int32))),
            ]
            ids, ends, documents = ids[size:], ends[len(done) :] - size, [held.slice(len(done))]
            return pa.RecordBatch.from_arrays(columns, schema=schema)

        system.create_dir(path.rpartition("/")[0], recursive=True)
        with system.open_output_stream(path) as sink, pa.ipc.new_stream(sink, schema) as file:
            for batch in lots(iterator):
                documents.append(batch.column(0).cast(doc_type))
                for texts in text_slices(batch.column(1)):
                    found, first = table.ids(texts)
                    found = np.insert(found, first[1:], self.end_id).astype(ids.dtype)
                    ends = np.append(ends, len(ids) + first[1:] + np.arange(1, len(first)))
                    ids = np.append(ids, found)
                    tokens += len(found)
                if len(ids) >= max(_BATCH_TOKENS, length):
                    file.write_batch(rows(len(ids) // length))
            if len(ids):
                file.write_batch(rows(-(-len(ids) // length)))
        return WrittenFile(TaskContext.get().partitionId(), name, tokens)

    def commit(self, messages: list[WrittenFile | None]) -> None:
        """List the files in the order of their documents: a line's worth for each task."""
        files = sorted((m for m in messages if m is not None), key=lambda m: m.part)
        system, path = file_system(f"{self.folder}/{_MANIFEST}")
        content = {
            "doc_id": self.doc_id.jsonValue(), "length": self.length,
            "files": [{"name": f.name, "tokens": f.tokens} for f in files if f.tokens],
        }
        system.create_dir(path.rpartition("/")[0], recursive=True)
        with system.open_output_stream(path) as sink:
            sink.write(json.dumps(content).encode())


def manifest(folder: str) -> dict:
    """The sequence length, the type of document ids, and the files in order."""
    system, path = file_system(f"{folder.rstrip('/')}/{_MANIFEST}")
    with system.open_input_stream(path) as source:
        return json.loads(source.read())


class SequenceReader(DataSourceReader):
    """Puts documents together again, one task for each file."""

    def __init__(self, folder: str, schema: StructType):
        self.folder, self.schema = folder.rstrip("/"), schema

    def partitions(self) -> list[TokenFile]:
        files, start = [], 0
        for file in manifest(self.folder)["files"]:
            files.append(TokenFile(f"{self.folder}/{file['name']}", start))
            start += file["tokens"]
        return files or [TokenFile("", 0)]

    def read(self, partition: TokenFile) -> Iterator[pa.RecordBatch]:
        if not partition.path:
            return
        system, path = file_system(partition.path)
        start, begun = partition.start, []
        with system.open_input_file(path) as source, pa.ipc.open_stream(source) as file:
            for batch in file:
                ids = batch.column("ids").flatten().to_numpy()[: batch.column("mask").flatten().true_count].astype("<u4")
                row = batch.column("ends").value_parent_indices().to_numpy()
                ends = row * len(batch.column("ids")[0]) + batch.column("ends").flatten().to_numpy()
                if not len(ends):
                    begun.append(ids)
                    continue
                held = sum(map(len, begun))
                flat = np.concatenate([*begun, ids[: ends[-1]]])
                begun = [ids[ends[-1] :]]
                offsets = np.concatenate([[0], ends + held])
                values = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(ends), [None, pa.py_buffer(4 * offsets), pa.py_buffer(flat)]
                )
                yield pa.RecordBatch.from_arrays(
                    [batch.column("documents").flatten(), pa.array(start + offsets[:-1]), pa.array(np.diff(offsets)),
                     values.cast(pa.binary())],
                    names=self.schema.names,
                )
                start += int(offsets[-1])


class TokenSequences(DataSource):
    """Token sequences of documents under ``path``."""

    @classmethod
    def name(cls) -> str:
        return "token_sequences"

    def schema(self) -> StructType:
        documents = StructType.fromJson(manifest(self.options["path"])["doc_id"])
        return documents.add("start", LongType()).add("n_tokens", LongType()).add("ids", BinaryType())

    def reader(self, schema: StructType) -> SequenceReader:
        return SequenceReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> SequenceWriter:
        return SequenceWriter(self.options, schema)


def write_token_files(
    documents: DataFrame, folder: str, tokenizer: str, doc_id: str = "doc_id", text: str = "text", length: int = 2048,
    end_id: int = 0,
) -> None:
    """Tokenise documents and store them in ``folder``, which must be new.

    Documents follow one another by ascending id, nulls first, each ended by
    ``end_id``. Rows with the same id are ordered by a hash of their text. The
    stream of tokens is cut into sequences of ``length``, and only the last one of
    a file is filled up. Null texts count as empty and give the end token alone.

    Each sequence has its ``ids`` in 16 bits where the vocabulary allows it, else
    in 32, a ``mask`` that is false for filling, the ids of the ``documents`` that
    end in it, and how many of its tokens come before the ``ends`` of these."""
    spark = documents.sparkSession
    spark.dataSource.register(TokenSequences)
    rows = documents.select(F.col(doc_id), F.coalesce(text, F.lit("")).alias("text"))
    order = [F.col(rows.columns[0]).asc(), F.xxhash64("text")]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    options = {"tokenizer": tokenizer, "length": str(length), "end_id": str(end_id)}
    rows.write.format("token_sequences").options(**options).mode("append").save(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder: their id, ``start`` (tokens before them),
    ``n_tokens`` and ``ids`` as little-endian 32-bit integers."""
    spark.dataSource.register(TokenSequences)
    return spark.read.format("token_sequences").load(folder)


class Sequences:
    """The sequences of one local file, mapped into memory. ``file[i]`` gives the
    ids and the mask of one as views, without reading the others. A mask is an
    Arrow array, since it takes one bit a token."""

    def __init__(self, path: str):
        self._batches = pa.ipc.open_stream(pa.memory_map(path)).read_all().to_batches()
        self._first = np.cumsum([0, *map(len, self._batches)])

    def __len__(self) -> int:
        return int(self._first[-1])

    def __getitem__(self, i: int) -> tuple[np.ndarray, pa.BooleanArray]:
        if not 0 <= i < len(self):
            raise IndexError(i)
        part = int(np.searchsorted(self._first, i, "right")) - 1
        ids, mask = (self._batches[part].column(c)[i - self._first[part]].values for c in ("ids", "mask"))
        return ids.to_numpy(zero_copy_only=True), mask
