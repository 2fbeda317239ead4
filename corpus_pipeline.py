"""From raw documents to packed training sequences.

    from corpus_pipeline import run
    sequences = run(spark, "s3a://bucket/corpus")

The folder holds the tables documents, labels and benchmark as Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewmart.llm import stages
from reviewmart.sources.tables import source_path
from reviewmart.workspace import fresh_dir

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("similar documents", stages.keep_one_of_similar),
    ("benchmark decontamination", stages.drop_contaminated),
    ("secrets", stages.redact_secrets),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder. Each stage's result is
    written to the shared work folder and read again by the next."""
    documents = spark.read.parquet(source_path(sf_dir, "documents"))
    for name, stage in STAGES:
        folder = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, documents, sf_dir).write.parquet(folder)
        documents = spark.read.parquet(folder)
    return documents
