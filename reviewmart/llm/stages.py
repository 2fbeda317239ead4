"""Stages that turn raw documents into packed training sequences.

Each takes the documents that the stage before has kept. All but the last
return the columns of documents.
"""

from __future__ import annotations

import os

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart.llm.decontaminate import mark_benchmark_overlap
from reviewmart.llm.packing import pack, token_pieces
from reviewmart.llm.queries import TOXIC_FROM
from reviewmart.llm.samples import label_share, labelled_sample
from reviewmart.llm.secrets import fit_tagger_on, redact
from reviewmart.llm.similar_documents import similar_documents, stored_ids
from reviewmart.llm.toxicity import fit_toxicity, score_toxicity
from reviewmart.sources.tables import source_path
from reviewmart.workspace import release_shuffles


def _keep_where(documents: DataFrame, judge: Callable[[DataFrame], DataFrame], condition: Column) -> DataFrame:
    """The documents for which what ``judge`` adds meets the condition. Their own
    columns stay as they are, also where ``judge`` adds one of the same name."""
    own = {name: f"_own_{i}" for i, name in enumerate(documents.columns) if name not in ("doc_id", "text")}
    kept = judge(documents.withColumnsRenamed(own)).where(condition)
    return kept.select(*(F.col(own.get(name, name)).alias(name) for name in documents.columns))


def drop_toxic(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that score as toxic. Null and empty texts stay."""
    labels = spark.read.parquet(source_path(source_dir, "labels"))
    model = fit_toxicity(labelled_sample(documents, labels, "toxic", max_rows=2400), label_share(labels, "toxic"))
    toxic = (F.col("toxicity") >= TOXIC_FROM) & (F.coalesce(F.length("text"), F.lit(0)) > 0)
    return _keep_where(documents, lambda rows: score_toxicity(rows, model), ~toxic)


def keep_one_of_similar(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group whose members share
    at least 80 % of their five-word shingles with another. Of rows that repeat
    both id and text one stays."""
    groups = similar_documents(documents.select("doc_id", "text"), size=5, percent=80).checkpoint()
    first = F.col("doc_id") == F.col("component_id")
    similar = stored_ids(groups.where(~first).select("doc_id"))
    repeated = stored_ids(groups.where(first).groupBy("doc_id").count().where("count > 1").select("doc_id"))
    release_shuffles(spark)
    kept = documents.join(similar, "doc_id", "left_anti").select(*documents.columns)
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.join(repeated, "doc_id", "left_anti").unionByName(once).select(*documents.columns)


def drop_contaminated(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark items. Null
    and empty texts repeat nothing and stay."""
    benchmark = spark.read.parquet(source_path(source_dir, "benchmark"))
    return _keep_where(documents, lambda rows: mark_benchmark_overlap(rows, benchmark), ~F.col("contaminated"))


def redact_secrets(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Replace secrets in the texts by a mark, and count the characters anew. Null
    and empty texts stay as they are."""
    clean = redact(documents, tagger=fit_tagger_on(documents))
    counted = clean.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in clean.columns else clean
    return counted.select(*documents.columns)


def pack_sequences(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Place every document in training sequences of 1024 tokens. Each piece has
    its token ids in ``ids``, as little-endian 32-bit integers."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack(token_pieces(documents, tokenizer, keep_ids=True))
