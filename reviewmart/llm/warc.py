"""Web archives: write pages as WARC records, and read records as a Spark data source."""

from __future__ import annotations

import gzip
import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import (
    DataSource, DataSourceArrowWriter, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull, WriterCommitMessage,
)
from pyspark.sql.types import StructType

from reviewmart.llm.storage import file_system

_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_LINE = "\r\n"

#: Columns of the data source and the header that each holds.
HEADERS = {
    "record_id": "warc-record-id", "record_type": "warc-type", "refers_to": "warc-refers-to",
    "target_uri": "warc-target-uri", "payload_digest": "warc-payload-digest", "date": "warc-date",
}
SCHEMA = ", ".join(f"{name} string" for name in HEADERS) + ", payload_bytes long, payload binary"


def write_archives(
    pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html",
    date: str = "2024-01-01T00:00:00Z", revisit_from: int = 1000,
) -> None:
    """Write one record for each page to new archives in ``folder``.

    Of pages with equal payloads of at least ``revisit_from`` bytes, the one with
    the largest id is stored as a response. The others become revisits that name
    it and hold no payload. Null payloads count as empty. A record's id is
    ``urn:page:`` and the page's; the full payload's length is kept in a header of
    its own. Each record is a gzip member, as readers of web archives expect."""
    rows = pages.select(
        F.col(page_id).alias("id"), F.regexp_replace(F.coalesce(url, F.lit("")), r"\s", "%20").alias("url"),
        F.coalesce(html, F.lit("")).alias("html"),
    )
    rows = rows.withColumns({"digest": F.sha1("html"), "bytes": F.octet_length("html")})
    stored = rows.where(F.col("bytes") >= revisit_from).groupBy("digest").agg(F.max("id").alias("stored")).checkpoint()
    rows = rows.join(stored, "digest", "left")
    revisit = F.col("stored") != F.col("id")
    body = F.when(revisit, F.lit("")).otherwise(F.col("html"))

    def header(name: str, *value) -> F.Column:
        return F.concat(F.lit(f"{name}: "), *(F.lit(v) if isinstance(v, str) else v.cast("string") for v in value), F.lit(_LINE))

    again = F.concat(header("WARC-Profile", _REVISIT), header("WARC-Refers-To", "<urn:page:", F.col("stored"), ">"))
    record = F.concat(
        F.lit("WARC/1.1" + _LINE),
        header("WARC-Type", F.when(revisit, F.lit("revisit")).otherwise(F.lit("response"))),
        header("WARC-Record-ID", "<urn:page:", F.coalesce(F.col("id").cast("string"), F.lit("")), ">"),
        header("WARC-Date", date),
        header("WARC-Target-URI", F.col("url")),
        header("WARC-Payload-Digest", "sha1:", F.col("digest")),
        header("X-Payload-Length", F.col("bytes")),
        F.when(revisit, again).otherwise(F.lit("")),
        header("Content-Type", "text/html"),
        header("Content-Length", F.octet_length(body)),
        F.lit(_LINE), body, F.lit(_LINE * 2),
    )
    pages.sparkSession.dataSource.register(WarcDataSource)
    rows.select(record.alias("record")).write.format("warc").mode("append").save(folder)


class WarcWriter(DataSourceArrowWriter):
    """Writes whole records, one compressed archive for each task.

    An archive gets its final name when it is complete, the same for each attempt
    at a task. What a lost task leaves behind starts with ``_`` and isn't read."""

    def __init__(self, folder: str):
        self.folder = folder.rstrip("/")

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WriterCommitMessage:
        system, folder = file_system(self.folder)
        name = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        system.create_dir(folder, recursive=True)
        unfinished = f"{folder}/_{uuid.uuid4().hex}-{name}"
        with system.open_output_stream(unfinished, compression=None) as sink:
            for batch in iterator:
                for record in batch.column(0):
                    sink.write(gzip.compress(record.as_buffer(), compresslevel=5, mtime=0))
        system.move(unfinished, f"{folder}/{name}")
        return WriterCommitMessage()


@dataclass
class Archive(InputPartition):
    """One archive file."""

    path: str


def records(stream: io.BufferedReader, wanted: list[tuple[str, frozenset[str]]], payload: bool) -> Iterator[dict]:
    """The records whose headers have the wanted values. A payload is skipped, and
    not read, unless its record is wanted and ``payload`` is set."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        headers = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        size = int(headers.get("content-length", 0))
        use = all(headers.get(name) in values for name, values in wanted)
        if use and payload:
            headers["payload"] = stream.read(size)
        else:
            stream.seek(size, io.SEEK_CUR)
        if use:
            headers["payload_bytes"] = int(headers.get("x-payload-length", size))
            yield headers


def _unpacked(stream: io.BufferedReader) -> io.BufferedReader:
    """The content of an archive, which may be compressed, whatever its name."""
    packed = stream.peek(2)[:2] == b"\x1f\x8b"
    return io.BufferedReader(gzip.GzipFile(fileobj=stream), 1 << 20) if packed else stream


class WarcReader(DataSourceReader):
    def __init__(self, path: str, schema: StructType):
        self.path, self.columns, self.wanted = path, schema.names, []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        """Take over comparisons of headers with given values; Spark applies the rest."""
        for item in filters:
            name = HEADERS.get(item.attribute[0]) if hasattr(item, "attribute") else None
            if name and isinstance(item, EqualTo):
                self.wanted.append((name, frozenset([item.value])))
            elif name and isinstance(item, In):
                self.wanted.append((name, frozenset(item.value)))
            elif not (name == HEADERS["record_type"] and isinstance(item, IsNotNull)):
                yield item

    def partitions(self) -> list[Archive]:
        system, path = file_system(self.path)
        found = system.get_file_info(fs.FileSelector(path, recursive=True))
        prefix = self.path[: self.path.index(path)] if path in self.path else ""
        return [
            Archive(prefix + file.path) for file in found
            if file.is_file and file.size and not file.base_name.startswith(("_", "."))
        ] or [Archive("")]

    def read(self, partition: Archive) -> Iterator[pa.RecordBatch]:
        if not partition.path:
            return
        system, path = file_system(partition.path)
        rows, held = [], 0
        with _unpacked(io.BufferedReader(system.open_input_file(path), 1 << 20)) as stream:
            for record in records(stream, self.wanted, "payload" in self.columns):
                rows.append([record.get(HEADERS.get(name, name)) for name in self.columns])
                held += len(record.get("payload", b"")) + 500
                if held > 8 << 20:
                    yield self._batch(rows)
                    rows, held = [], 0
        if rows:
            yield self._batch(rows)

    def _batch(self, rows: list[list]) -> pa.RecordBatch:
        kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}
        columns = [pa.array(c, kinds.get(n, pa.string())) for n, c in zip(self.columns, zip(*rows, strict=True), strict=True)]
        return pa.RecordBatch.from_arrays(columns, names=self.columns)


class WarcDataSource(DataSource):
    """Records of the WARC files under ``path``, compressed or not."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return SCHEMA

    def reader(self, schema: StructType) -> WarcReader:
        return WarcReader(self.options["path"], schema)

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        return WarcWriter(self.options["path"])


def read_archives(spark: SparkSession, folder: str, payload: bool = True) -> DataFrame:
    """The records of archives, one task for each file.

    Conditions on headers that compare with given values are applied while
    reading. Payloads are only read with ``payload``, and only of the records that
    such conditions keep. Turns on filter pushdown for Python data sources in the
    session."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)
    reader = spark.read.format("warc")
    return (reader if payload else reader.schema(SCHEMA.replace(", payload binary", ""))).load(folder)
