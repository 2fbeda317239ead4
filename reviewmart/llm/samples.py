"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_sample(
    documents: DataFrame,
    labels: DataFrame,
    label: str,
    doc_id: str = "doc_id",
    text: str = "text",
    usable: Column | None = None,
    max_rows: int = 6000,
    max_chars: int = 50_000,
) -> pa.Table:
    """Texts with their 0 or 1 label, as columns ``text`` and ``label``.

    At most ``max_rows`` labelled ids are used, half of them (where there are so
    many) from either class, picked by a hash of the id. ``usable`` is a
    condition on the labels. Ids with both labels aren't used. Texts over ``max_chars`` are not learned from, so
    the sample has a fixed largest size. It is small enough to send the picked
    ids to the documents, which are read once and not shuffled."""
    rows = labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull())
    if usable is not None:
        rows = rows.where(usable)
    rows = rows.select(F.col(doc_id).alias("_id"), F.col(label).cast("int").alias("label"))
    picked = [
        rows.where(F.col("label") == value).orderBy(F.xxhash64("_id"), "_id").limit(max_rows // 2) for value in (0, 1)
    ]
    picked = picked[0].unionByName(picked[1]).groupBy("_id").agg(F.min("label").alias("label"), F.max("label").alias("_most"))
    picked = picked.where(F.col("label") == F.col("_most")).drop("_most")
    texts = documents.select(F.col(doc_id).alias("_id"), F.coalesce(text, F.lit("")).alias("text"))
    found = texts.where(F.length("text") <= max_chars).join(F.broadcast(picked), "_id")
    return found.orderBy("_id").select("text", "label").toArrow()


def label_share(
    labels: DataFrame, label: str, doc_id: str = "doc_id", usable: Column | None = None, otherwise: float = 0.5
) -> float:
    """The share of 1 among all usable 0 or 1 labels, kept between 0.01 and 0.99."""
    rows = labels.where(F.col(label).isin(0, 1) & F.col(doc_id).isNotNull())
    found = (rows if usable is None else rows.where(usable)).agg(F.avg(label)).first()[0]
    return otherwise if found is None else min(max(float(found), 0.01), 0.99)
