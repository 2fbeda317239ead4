"""Category lists: tokens, global counts, tiers and one label per business.

A business lists its categories as one comma-separated string. The text is cut
to ``width`` characters first (the target column's width), then split on every
comma; each piece is lower-cased and stripped of outer spaces. Empty pieces and
repeats are real tokens: they are counted like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reviewmart.functions.text import normalize, truncate

UNKNOWN = "unknown"


def category_pieces(categories: Column, width: int = 255) -> Column:
    """Array of normalised tokens of a category list (NULL stays NULL)."""
    return F.transform(F.split(truncate(categories, width), ",", -1), normalize)


def first_token(categories: Column, width: int = 255) -> Column:
    """The normalised token at position 0; a pure projection, no shuffle."""
    return normalize(F.element_at(F.split(truncate(categories, width), ",", -1), 1))


def category_tokens(business: DataFrame, width: int = 255) -> DataFrame:
    """One row per listed token: business_id, pos (0-based), category."""
    return business.select(
        "business_id",
        F.posexplode(F.split(truncate("categories", width), ",", -1)).alias("pos", "piece"),
    ).select("business_id", F.col("pos").cast("int").alias("pos"), normalize("piece").alias("category"))


def category_counts(tokens: DataFrame) -> DataFrame:
    """Occurrences of each category over all tokens (map-side partial counts)."""
    return tokens.groupBy("category").agg(F.count(F.lit(1)).alias("count"))


def popular(counts: DataFrame, threshold: int = 10000) -> DataFrame:
    return counts.where(F.col("count") >= threshold)


def rare(counts: DataFrame, threshold: int = 10000) -> DataFrame:
    return counts.where(F.col("count") < threshold)


def label_with_fallback(tier: Column, category: Column, default: str = UNKNOWN) -> Column:
    """The token when it has a tier (popular or rare), else ``default``."""
    return F.when(tier.isin("popular", "rare"), category).otherwise(F.lit(default))


def category_tiers(tokens: DataFrame, counts: DataFrame, threshold: int = 10000) -> DataFrame:
    """Each token with its global count and tier: popular (count >= threshold),
    rare (below) or unknown (no count). One left join against the counts, whose
    size is the category vocabulary, in place of one join per tier."""
    joined = tokens.join(counts, "category", "left")
    tier = (
        F.when(F.col("count") >= threshold, F.lit("popular"))
        .when(F.col("count") < threshold, F.lit("rare"))
        .otherwise(F.lit(UNKNOWN))
    )
    return joined.select(
        "business_id", "pos", "category", "count", tier.alias("tier"),
        label_with_fallback(tier, F.col("category")).alias("label"),
    )


def first_category(tokens: DataFrame) -> DataFrame:
    """Per business_id, the token at the lowest position; ties between repeated
    business rows go to the smaller text. Position 0 always exists when a
    business has tokens, so only position-0 tokens are shuffled."""
    return (
        tokens.where(F.col("pos") == 0)
        .groupBy("business_id")
        .agg(F.min("category").alias("type"))
    )


def most_frequent_category(business: DataFrame, counts: DataFrame, width: int = 255) -> DataFrame:
    """Per business row, its listed non-empty token with the highest global
    count; ties go to the lowest position, then the smaller text. A business
    with no usable token gets ``unknown``.

    Each token is joined to its global count; the count table has one row per
    distinct category, so Spark broadcasts it whenever its measured size
    allows. One aggregation keyed by business_id then keeps the smallest
    (-count, pos, category). Tokens are exploded with ``posexplode_outer`` so
    a business with a NULL list still reaches the aggregation and gets
    ``unknown``."""
    rows = business.select(
        "business_id",
        F.posexplode_outer(F.split(truncate("categories", width), ",", -1)).alias("pos", "piece"),
    ).select("business_id", "pos", normalize("piece").alias("category"))
    scored = rows.join(counts, "category", "left")
    best = scored.groupBy("business_id").agg(
        F.min(
            F.when(
                F.col("category").isNotNull() & (F.col("category") != ""),
                F.struct((-F.col("count")).alias("neg"), F.col("pos"), F.col("category")),
            )
        ).alias("best")
    )
    return best.select(
        "business_id", F.coalesce(F.col("best.category"), F.lit(UNKNOWN)).alias("type")
    )


def category_pairs(business: DataFrame, width: int = 255) -> DataFrame:
    """Unordered pairs of distinct non-empty tokens listed by each business row.

    Pairs are built inside the row with array functions. A list is cut to
    ``width`` characters, so it holds at most ``width // 2 + 1`` tokens and at
    most a fixed number of pairs per row, whatever the data size."""
    toks = F.array_sort(
        F.array_distinct(F.filter(category_pieces(F.col("categories"), width), lambda t: t != ""))
    )
    pairs = F.flatten(
        F.transform(
            toks,
            lambda a, i: F.transform(
                F.slice(toks, i + 2, F.greatest(F.size(toks) - i - 1, F.lit(0))),
                lambda b: F.struct(a.alias("category_a"), b.alias("category_b")),
            ),
        )
    )
    return business.select(F.explode(pairs).alias("p")).select("p.category_a", "p.category_b")
