"""Review-level reductions: latest versions, exact duplicates, duplicate reports.

The review source is delivered with exact repeats and with edited versions that
reuse a review_id. Reports count each review once, in its latest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reviewmart.functions.casts import to_int

REVIEW_COLUMNS = ["review_id", "user_id", "business_id", "stars", "useful", "funny", "cool", "text", "date"]

# Order of preference among versions of one review: latest date first (a NULL
# date loses to any date), then the remaining fact columns so the choice never
# depends on arrival order or partitioning.
_VERSION_ORDER = ["date", "stars", "useful", "funny", "cool", "user_id", "business_id"]


def latest_versions(review: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per review_id: the version with the latest date.

    A single aggregation keyed by review_id keeps the greatest struct of
    (date, other fact columns, carried columns); repeats collapse for free and
    map-side partial aggregation drops most repeats before the shuffle. Only the
    columns needed downstream are carried, so large text is shuffled only when
    a caller asks for it."""
    order = _VERSION_ORDER + [c for c in carry if c not in _VERSION_ORDER]
    best = review.groupBy("review_id").agg(F.max(F.struct(*order)).alias("v"))
    return best.select("review_id", *[F.col(f"v.{c}").alias(c) for c in order])


def fact_columns(reviews: DataFrame, with_review_first: bool = False) -> DataFrame:
    """The eight typed fact columns of review rows."""
    cols = [
        F.col("business_id"),
        F.col("user_id"),
        F.col("review_id"),
        F.to_date(F.col("date")).alias("date"),
        F.col("stars").cast("double").alias("stars"),
        to_int("useful", reviews.schema["useful"].dataType).alias("useful"),
        to_int("funny", reviews.schema["funny"].dataType).alias("funny"),
        to_int("cool", reviews.schema["cool"].dataType).alias("cool"),
    ]
    if with_review_first:
        cols = [cols[2], cols[0], cols[1]] + cols[3:]
    return reviews.select(*cols)


def duplicate_report(review: DataFrame) -> DataFrame:
    """review_ids delivered more than once: rows, distinct versions, latest date.

    Repeated ids are a small share of the table, so they are found first from
    the id column alone; only their rows are then compared column by column.
    Adaptive execution broadcasts the repeated-id list when its measured size
    is small and shuffles it otherwise."""
    repeated = (
        review.groupBy("review_id").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)
    )
    rows = review.join(repeated.select("review_id"), "review_id", "left_semi")
    versions = rows.groupBy(*REVIEW_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    return versions.groupBy("review_id").agg(
        F.sum("n").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("versions"),
        F.max("date").alias("latest_date"),
    )
