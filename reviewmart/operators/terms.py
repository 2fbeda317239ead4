"""Word terms of free text: maximal runs of Unicode letters, lower-cased."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def letter_terms(text: Column) -> Column:
    """Array of terms; digits, punctuation, spaces and emoji separate terms.
    Terms are separated before lower-casing, which can turn one letter into a
    letter and a mark. Built from code-generated functions only (no lambda)."""
    letters = F.regexp_replace(text, r"[^\p{L}]+", " ")
    return F.array_remove(F.split(F.lower(letters), " ", -1), "")


def term_counts(docs: DataFrame, group_cols: list[str], text_col: str = "text") -> DataFrame:
    """Per group and term: total occurrences and number of documents holding
    the term. Each row of ``docs`` is one document.

    Each document gives the list of its terms and the list of its distinct terms.
    Both are counted in one grouping by (group, term) with map-side partial sums,
    so a task's memory follows the vocabulary, not the number of documents."""
    terms = docs.select(*group_cols, letter_terms(F.col(text_col)).alias("_terms"))
    lists = terms.select(*group_cols, F.posexplode(F.array("_terms", F.array_distinct("_terms"))).alias("_distinct", "_list"))
    return lists.select(*group_cols, "_distinct", F.explode("_list").alias("term")).groupBy(*group_cols, "term").agg(
        F.count_if(F.col("_distinct") == 0).alias("occurrences"), F.count_if(F.col("_distinct") == 1).alias("reviews")
    )
