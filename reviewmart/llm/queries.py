"""The operators over the tables of a source folder, with their production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart.llm.alignment import align_tokens, link_counts, score_links
from reviewmart.llm.decontaminate import mark_benchmark_overlap
from reviewmart.llm.packing import pack, token_pieces
from reviewmart.llm.passages import remove_repeated_passages
from reviewmart.llm.periodic import collapse_runs
from reviewmart.llm.quality import fit_quality, score_quality
from reviewmart.llm.samples import label_share, labelled_sample
from reviewmart.llm.secrets import find_secrets, fit_tagger_on
from reviewmart.llm.similar_vectors import similar_vectors
from reviewmart.llm.substrings import remove_repeated_substrings
from reviewmart.llm.token_files import read_token_files, write_token_files
from reviewmart.llm.toxicity import fit_toxicity, score_toxicity
from reviewmart.llm.warc import read_archives, write_archives
from reviewmart.sources.tables import source_path
from reviewmart.workspace import fresh_dir


def _read(spark: SparkSession, source_dir: str, table: str, *columns: str) -> DataFrame:
    return spark.read.parquet(source_path(source_dir, table)).select(*columns)


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its words, how many repeat a benchmark passage, and of which items."""
    documents = _read(spark, source_dir, "documents", "doc_id", "text")
    marked = mark_benchmark_overlap(documents, _read(spark, source_dir, "benchmark", "item_id", "text"))
    return marked.select(
        "doc_id", "n_words", "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: how many secrets each fixed pattern finds, and where all secrets are."""
    documents = _read(spark, source_dir, "documents", "doc_id", "text")
    found = find_secrets(documents, fit_tagger_on(documents))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    fixed = F.filter("secrets", lambda s: s["kind"] != "tagged")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(listed(fixed), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document in training sequences of 1024 tokens: per piece its place in document and sequence."""
    documents = _read(spark, source_dir, "documents", "doc_id", "text")
    packed = pack(token_pieces(documents, _tokenizer("byte_bpe_50k.json")))
    return packed.select(
        "doc_id", "piece", "start", F.col("length").cast("long").alias("length"), "ids_crc32", "sequence_id", "offset"
    )


def _held_out(fold: int, folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """A quality score for every document, learned from two thirds of the labelled ones."""
    documents = _read(spark, source_dir, "documents", "doc_id", "text")
    labels = _read(spark, source_dir, "labels", "doc_id", "quality")
    usable = ~_held_out(1, 3)
    model = fit_quality(documents.where(usable), labels.where(usable), label_share(labels, "quality", usable=usable))
    return score_quality(documents, model).select(
        "doc_id", _held_out(1, 3).alias("held_out"), F.col("quality").alias("score"),
        (F.col("quality") >= 0.5).cast("int").alias("predicted"),
    )


TOXIC_FROM = 0.3


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from three quarters of the labelled ones."""
    documents = _read(spark, source_dir, "documents", "doc_id", "text")
    labels = _read(spark, source_dir, "labels", "doc_id", "toxic")
    usable = ~_held_out(2, 4)
    sample = labelled_sample(documents, labels, "toxic", usable=usable, max_rows=2400)
    model = fit_toxicity(sample, label_share(labels, "toxic", usable=usable))
    return score_toxicity(documents, model).select(
        "doc_id", _held_out(2, 4).alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted"),
    )


_REMOVED = "aggregate(removed, 0L, (n, s) -> n + s.end - s.start)"


def repeated_substrings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its bytes, how many lie in strings of 200 bytes that occur again, and a digest of the rest."""
    found = remove_repeated_substrings(_read(spark, source_dir, "documents", "doc_id", "text"))
    return found.select(
        "doc_id", "n_bytes", F.expr(_REMOVED).alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: its words, how many lie in passages of 35 words that occur again, and a digest of the rest."""
    found = remove_repeated_passages(_read(spark, source_dir, "documents", "doc_id", "text"))
    return found.select("doc_id", "n_words", F.expr(_REMOVED).alias("n_removed"), F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per vector: how many others have a cosine of 0.9 or more with it, and its group of linked vectors."""
    return similar_vectors(_read(spark, source_dir, "embeddings", "vec_id", "embedding"))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Web pages written as WARC records and read back: per page its payload's digest and how it is stored."""
    folder = fresh_dir(spark, "archives")
    write_archives(_read(spark, source_dir, "pages", "page_id", "url", "html"), folder)
    records = read_archives(spark, folder, payload=False)

    def page(record: str) -> Column:
        return F.regexp_extract(record, "<urn:page:(.*)>", 1).try_cast("long")

    return records.select(
        page("record_id").alias("page_id"), "payload_bytes",
        F.regexp_replace("payload_digest", "^sha1:", "").alias("payload_digest"),
        "record_type", page("refers_to").alias("refers_to"),
    )


def periodic_runs(documents: DataFrame) -> DataFrame:
    """Per document: its runs of repeated words, the longest of them, and digests
    of all runs and of the text with each run cut to one period."""
    found = collapse_runs(documents.select("doc_id", "text"))
    longest = F.expr("array_min(transform(runs, r -> struct(-r.length, r.start, r.period, r.length)))")
    listed = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return found.withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"), F.col("longest.length").alias("length"), F.col("longest.period").alias("period"),
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def stored_token_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document tokenised, stored as sequences of equal length and read back:
    per document where its tokens lie, and a checksum of their ids."""
    folder = fresh_dir(spark, "token-files")
    write_token_files(_read(spark, source_dir, "documents", "doc_id", "text"), folder, _tokenizer("byte_bpe_50k.json"))
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def aligned_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: how the tokens of two tokenizers correspond, and how common
    these correspondences are in all documents."""
    documents = _read(spark, source_dir, "documents", "doc_id", "text")
    aligned = align_tokens(documents, _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
    digest = F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise("")
    folder = fresh_dir(spark, "aligned-tokens")
    aligned.withColumn("groups_sha256", digest).drop("text", "groups").write.option("compression", "zstd").parquet(folder)
    aligned = spark.read.parquet(folder)
    return score_links(aligned, link_counts(aligned)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
