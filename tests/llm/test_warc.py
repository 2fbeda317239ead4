import gzip
import zlib

import hashlib

from pyspark.sql.datasource import EqualTo

from reviewmart.llm.storage import arrow_uri
from reviewmart.llm.warc import WarcReader, read_archives, write_archives
from reviewmart.workspace import fresh_dir


def test_round_trip(spark):
    long = "<p>ü\r\n\r\nWARC/1.1\r\n" + "x" * 1200
    rows = [(1, "http://a/ b\n", long), (2, None, long), (3, "http://c", None), (4, "http://d", ""), (5, "e", "same"),
            (6, "e", "same"), (7, "f", long + "\n"), (None, "g", "no id")]
    folder = fresh_dir(spark, "archives")
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    found = {r.record_id: r for r in read_archives(spark, folder).collect()}
    assert len(found) == len(rows)
    for page, _, html in rows:
        record = found[f"<urn:page:{'' if page is None else page}>"]
        data = (html or "").encode()
        assert record.payload_digest == "sha1:" + hashlib.sha1(data).hexdigest()
        assert record.payload_bytes == len(data)
        assert record.payload == (b"" if page == 1 else data)
        assert (record.record_type, record.refers_to) == (("revisit", "<urn:page:2>") if page == 1 else ("response", None))


def test_headers_only_and_pushdown(spark):
    folder = fresh_dir(spark, "archives")
    rows = [(i, "u", "y" * 1000) for i in range(20)]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    found = read_archives(spark, folder, payload=False).where("record_type = 'revisit' and payload_bytes > 5")
    assert "payload" not in found.columns and found.count() == 19
    reader = WarcReader(folder, found.schema)
    rest = list(reader.pushFilters([EqualTo(("record_type",), "revisit"), EqualTo(("payload_bytes",), 5)]))
    assert rest == [EqualTo(("payload_bytes",), 5)] and reader.wanted == [("warc-type", frozenset(["revisit"]))]


def test_empty_table(spark):
    folder = fresh_dir(spark, "archives")
    write_archives(spark.createDataFrame([], "page_id long, url string, html string"), folder)
    assert read_archives(spark, folder).count() == 0


def test_archives_hold_a_member_for_each_record(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a", "one"), (2, None, None), (3, "http://c", "ü" * 40)], "page_id long, url string, html string")
    write_archives(pages.coalesce(1), str(tmp_path / "made"))
    (archive,) = (tmp_path / "made").glob("*.warc.gz")
    packed, types = archive.read_bytes(), []
    while packed:
        member = zlib.decompressobj(31)
        types.append(member.decompress(packed).split(b"\r\n")[1])
        packed = member.unused_data
    assert types == [b"WARC-Type: response"] * 3
    # The same archive without compression, and one that compresses all records as one stream.
    plain = gzip.decompress(archive.read_bytes())
    (tmp_path / "mixed").mkdir()
    (tmp_path / "mixed" / "plain.warc").write_bytes(plain)
    (tmp_path / "mixed" / "whole.warc.gz").write_bytes(gzip.compress(plain))
    found = read_archives(spark, str(tmp_path / "mixed")).where("record_type = 'response'").collect()
    assert sorted(bytes(r.payload) for r in found) == sorted([b"", b"one", ("ü" * 40).encode()] * 2)


def test_object_store_paths():
    assert arrow_uri("s3a://bucket/archives/part.warc.gz") == "s3://bucket/archives/part.warc.gz"
    assert arrow_uri("file:/data/a b") == "file:/data/a b" and arrow_uri("/data") == "/data"
