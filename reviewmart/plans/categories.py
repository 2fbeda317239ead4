"""Category jobs: tokens, counts, tiers, one label per business, pair counts
and category-level review summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewmart.functions.literals import clean_literal, dictionary_entries, is_dictionary
from reviewmart.functions.text import normalize

from reviewmart.operators import categories as cat
from reviewmart.operators.reviews import latest_versions
from reviewmart.plans.warehouse import typed_business_table
from reviewmart.sources import read_source

DEFAULT_WIDTH = 255
DEFAULT_THRESHOLD = 10000


def _business(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "business")


def business_category_tokens(spark: SparkSession, source_dir: str, width: int = DEFAULT_WIDTH) -> DataFrame:
    """One row per listed category token with its 0-based position."""
    return cat.category_tokens(_business(spark, source_dir), width)


def category_counts(spark: SparkSession, source_dir: str, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Occurrences of each normalised category over all listings."""
    return cat.category_counts(cat.category_tokens(_business(spark, source_dir), width))


def popular_categories(spark: SparkSession, source_dir: str, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Categories counted at least ``threshold`` times."""
    return cat.popular(category_counts(spark, source_dir), threshold)


def rare_categories(spark: SparkSession, source_dir: str, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Categories counted fewer than ``threshold`` times."""
    return cat.rare(category_counts(spark, source_dir), threshold)


def category_tiers(spark: SparkSession, source_dir: str, threshold: int = DEFAULT_THRESHOLD) -> DataFrame:
    """Each business token labelled popular, rare or unknown by its global count."""
    tokens = cat.category_tokens(_business(spark, source_dir))
    return cat.category_tiers(tokens, cat.category_counts(tokens), threshold)


def first_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each business's first listed normalised category."""
    return cat.first_category(cat.category_tokens(_business(spark, source_dir)))


def most_frequent_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each business's listed category that is most frequent overall, else unknown."""
    business = _business(spark, source_dir)
    counts = cat.category_counts(cat.category_tokens(business))
    return cat.most_frequent_category(business, counts)


def typed_business_most_frequent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Business dimension labelled with the most frequent listed category."""
    return typed_business_table(_business(spark, source_dir), strategy="most_frequent")


def category_pair_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Businesses listing each unordered pair of distinct categories together."""
    pairs = cat.category_pairs(_business(spark, source_dir))
    return pairs.groupBy("category_a", "category_b").agg(F.count(F.lit(1)).alias("businesses"))


def _review_figures_per_business(review: DataFrame) -> DataFrame:
    """Review rows, non-NULL star sum and count per business: partial sums per
    task absorb a hot business before the shuffle."""
    return review.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("stars").alias("star_sum"),
        F.count("stars").alias("star_n"),
    )


def category_review_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per type: businesses, reviews, mean review stars and mean business stars.

    Reviews are reduced to per-business sums before they meet the business
    table, so the join is business-sized whatever the review volume."""
    typed = typed_business_table(_business(spark, source_dir)).select("business_id", "type", "stars")
    per_business = _review_figures_per_business(read_source(spark, source_dir, "review"))
    joined = typed.join(per_business, "business_id", "left")
    return joined.groupBy("type").agg(
        F.count(F.lit(1)).alias("businesses"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("reviews"),
        (F.sum("star_sum") / F.sum("star_n")).alias("avg_stars"),
        F.avg("stars").alias("avg_business_stars"),
    )


def category_yearly_rating(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per (type, year): reviews in their latest version and mean stars."""
    typed = typed_business_table(_business(spark, source_dir)).select("business_id", "type")
    reviews = latest_versions(read_source(spark, source_dir, "review")).where(F.col("date").isNotNull())
    per_business_year = reviews.groupBy("business_id", F.year("date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("stars").alias("star_sum"), F.count("stars").alias("star_n")
    )
    joined = per_business_year.join(typed, "business_id", "inner")
    return joined.groupBy("type", "year").agg(
        F.sum("n").cast("long").alias("reviews"),
        (F.sum("star_sum") / F.sum("star_n")).alias("avg_stars"),
    )


def category_city_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per normalised city and business type: businesses and their share of
    the city's businesses, for regional category-mix reports. A NULL city or
    type is its own group. The share's window is keyed by city over the
    (city, type) counts, so a group holds one row per type of that city."""
    typed = typed_business_table(_business(spark, source_dir)).select(
        normalize("city").alias("city"), "type"
    )
    counts = typed.groupBy("city", "type").agg(F.count(F.lit(1)).alias("businesses"))
    city_total = F.sum("businesses").over(Window.partitionBy("city"))
    return counts.withColumn("share", F.col("businesses") / city_total)


def attribute_values(business: DataFrame) -> DataFrame:
    """One row per attribute of a business with its cleaned value, and one per
    ``option`` where the attribute is a dictionary of options.

    A dictionary that is malformed, nested or escaped stays whole as the value."""
    listed = business.select("business_id", F.explode("attributes").alias("attribute", "text"))
    plain = F.array(F.struct(F.lit(None).cast("string").alias("option"), clean_literal(F.col("text")).alias("value")))
    entries = F.when(is_dictionary(F.col("text")), dictionary_entries(F.col("text"))).otherwise(plain)
    return listed.select("business_id", "attribute", F.inline(entries).alias("option", "value"))


def business_attribute_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean attribute values of every business, dictionaries split by option."""
    return attribute_values(read_source(spark, source_dir, "business"))


def attribute_value_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Businesses carrying each (attribute key, raw value text) pair."""
    entries = _business(spark, source_dir).select(F.explode("attributes").alias("attribute", "value"))
    return entries.groupBy("attribute", "value").agg(F.count(F.lit(1)).alias("businesses"))


# ---------------------------------------------------------------- the same results as DuckDB SQL

_TOKENS_CTE = """
WITH tokens AS (
  SELECT business_id, CAST(t.pos - 1 AS INTEGER) AS pos, trim(lower(t.piece), ' ') AS category
  FROM business,
       LATERAL (SELECT unnest(string_split(substr(categories, 1, 255), ',')) AS piece,
                       generate_subscripts(string_split(substr(categories, 1, 255), ','), 1) AS pos) t
  WHERE categories IS NOT NULL
), counts AS (
  SELECT category, count(*) AS count FROM tokens GROUP BY category
)
"""

BUSINESS_CATEGORY_TOKENS_SQL = _TOKENS_CTE + "SELECT business_id, pos, category FROM tokens"

CATEGORY_COUNTS_SQL = _TOKENS_CTE + "SELECT category, count FROM counts"

POPULAR_CATEGORIES_SQL = _TOKENS_CTE + "SELECT category, count FROM counts WHERE count >= 10000"

RARE_CATEGORIES_SQL = _TOKENS_CTE + "SELECT category, count FROM counts WHERE count < 10000"

CATEGORY_TIERS_SQL = _TOKENS_CTE + """
SELECT t.business_id, t.pos, t.category, c.count,
       CASE WHEN c.count >= 10000 THEN 'popular' WHEN c.count < 10000 THEN 'rare' ELSE 'unknown' END AS tier,
       CASE WHEN c.count IS NOT NULL THEN t.category ELSE 'unknown' END AS label
FROM tokens t LEFT JOIN counts c ON t.category = c.category
"""

FIRST_CATEGORY_SQL = _TOKENS_CTE + """
SELECT business_id, min(category) AS type FROM tokens WHERE pos = 0 GROUP BY business_id
"""

MOST_FREQUENT_CATEGORY_SQL = _TOKENS_CTE + """
, ranked AS (
  SELECT t.business_id, t.category,
         row_number() OVER (PARTITION BY t.business_id ORDER BY c.count DESC, t.pos, t.category) AS rn
  FROM tokens t JOIN counts c ON t.category = c.category
  WHERE t.category <> ''
)
SELECT b.business_id, coalesce(r.category, 'unknown') AS type
FROM business b LEFT JOIN ranked r ON b.business_id = r.business_id AND r.rn = 1
"""

TYPED_BUSINESS_MOST_FREQUENT_SQL = _TOKENS_CTE + """
, ranked AS (
  SELECT t.business_id, t.category,
         row_number() OVER (PARTITION BY t.business_id ORDER BY c.count DESC, t.pos, t.category) AS rn
  FROM tokens t JOIN counts c ON t.category = c.category
  WHERE t.category <> ''
)
SELECT b.business_id, b.name, b.city, b.state, b.postal_code, b.latitude, b.longitude,
       substr(b.categories, 1, 255) AS categories, b.stars, b.review_count,
       coalesce(r.category, 'unknown') AS type
FROM business b LEFT JOIN ranked r ON b.business_id = r.business_id AND r.rn = 1
"""

CATEGORY_PAIR_COUNTS_SQL = _TOKENS_CTE + """
, distinct_tokens AS (SELECT DISTINCT business_id, category FROM tokens WHERE category <> '')
SELECT a.category AS category_a, b.category AS category_b, count(*) AS businesses
FROM distinct_tokens a JOIN distinct_tokens b
  ON a.business_id = b.business_id AND a.category < b.category
GROUP BY 1, 2
"""

_TYPED_CTE = """
WITH typed AS (
  SELECT business_id, stars,
         trim(lower(string_split(substr(categories, 1, 255), ',')[1]), ' ') AS type
  FROM business
)
"""

CATEGORY_REVIEW_SUMMARY_SQL = _TYPED_CTE + """
, per_business AS (
  SELECT business_id, count(*) AS n, sum(stars) AS s, count(stars) AS c FROM review GROUP BY 1
)
SELECT t.type, count(*) AS businesses, CAST(coalesce(sum(p.n), 0) AS BIGINT) AS reviews,
       sum(p.s) / sum(p.c) AS avg_stars, avg(t.stars) AS avg_business_stars
FROM typed t LEFT JOIN per_business p ON t.business_id = p.business_id
GROUP BY t.type
"""

CATEGORY_CITY_SHARE_SQL = """
WITH typed AS (
  SELECT trim(lower(city), ' ') AS city,
         trim(lower(string_split(substr(categories, 1, 255), ',')[1]), ' ') AS type
  FROM business
), counts AS (
  SELECT city, type, count(*) AS businesses FROM typed GROUP BY ALL
)
SELECT city, type, businesses, businesses / sum(businesses) OVER (PARTITION BY city) AS share
FROM counts
"""

ATTRIBUTE_VALUE_PROFILE_SQL = """
SELECT e.key AS attribute, e.value AS value, count(*) AS businesses
FROM (SELECT unnest(map_entries(attributes)) AS e FROM business WHERE attributes IS NOT NULL)
GROUP BY 1, 2
"""
