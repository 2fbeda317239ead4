"""Review reports: latest-version facts, per-business and per-city figures,
reconciliations, duplicate and orphan checks, terms and sketch estimates.

Reports that join reviews to businesses or users first reduce the reviews to
one partial aggregate per key, so the join is dimension-sized and a hot
business or user is absorbed by map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart.functions.text import normalize
from reviewmart.operators.layers import Layers
from reviewmart.operators.reviews import duplicate_report, fact_columns, latest_versions
from reviewmart.operators.sketches import approx_distinct, heavy_hitters
from reviewmart.operators.terms import term_counts
from reviewmart.operators.topk import top_k_per_group
from reviewmart.plans.users import conformed_elite_years
from reviewmart.sources import read_source
from reviewmart.workspace import fresh_dir


def _reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_source(spark, source_dir, "review")


def _latest(spark: SparkSession, source_dir: str, carry: tuple[str, ...] = ()) -> DataFrame:
    return latest_versions(_reviews(spark, source_dir), carry)


# ---------------------------------------------------------------- fact upsert

def merge_review_facts(spark: SparkSession, table_path: str, updates: DataFrame) -> int:
    """Merge review rows into the fact table at ``table_path`` by review_id,
    keeping per review the version with the latest timestamp (NULL loses).

    A merge writes the versions that it brings as a new layer, together with
    older layers that are hardly larger, so its cost follows its own size. Layers
    count once they are logged: a merge that dies before is simply redone.
    Merging the same rows again, in any order or batches, gives the same table.
    One merge at a time may run against a table. Returns the table's version."""
    state = Layers.open(spark, table_path)
    state.add("facts", latest_versions(updates), latest_versions)
    state.commit("merge")
    return state.version


def read_review_facts(spark: SparkSession, table_path: str) -> DataFrame:
    return fact_columns(Layers.open(spark, table_path).read("facts", latest_versions), with_review_first=True)


def review_fact_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Merge all review rows into an empty fact table, then merge them again
    (a rerun), and return the table: one row per review_id, latest version."""
    table = fresh_dir(spark, "review-facts")
    review = _reviews(spark, source_dir)
    merge_review_facts(spark, table, review)
    merge_review_facts(spark, table, review)
    return read_review_facts(spark, table)


# ---------------------------------------------------------------- per business / city

def business_review_stats_of(review: DataFrame) -> DataFrame:
    """Per business_id of the latest review versions: count, mean stars, and
    the first and last calendar day."""
    return business_totals(latest_versions(review))


def business_totals(latest: DataFrame) -> DataFrame:
    """Count, mean stars, first and last day per business of reviews listed once each."""
    return latest.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("stars").alias("avg_stars"),
        F.min(F.to_date("date")).alias("first_day"),
        F.max(F.to_date("date")).alias("last_day"),
    )


def business_review_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per business: reviews in latest version, mean stars, first and last day."""
    return business_review_stats_of(_reviews(spark, source_dir))


def monthly_reviews_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly review volume and mean stars per normalised city."""
    latest = _latest(spark, source_dir).where(F.col("date").isNotNull())
    per_business = latest.groupBy(
        "business_id", F.trunc(F.to_date("date"), "month").alias("month")
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("stars").alias("s"), F.count("stars").alias("c"))
    cities = read_source(spark, source_dir, "business").select(
        "business_id", normalize("city").alias("city")
    )
    joined = per_business.join(cities, "business_id", "left")
    return joined.groupBy("city", "month").agg(
        F.sum("n").cast("long").alias("reviews"), (F.sum("s") / F.sum("c")).alias("avg_stars")
    )


def top_rated_per_city(
    spark: SparkSession, source_dir: str, k: int = 10, min_reviews: int = 20
) -> DataFrame:
    """The ``k`` best-rated businesses per city among those with at least
    ``min_reviews`` reviews, by mean stars, then reviews, then business_id."""
    stats = business_review_stats(spark, source_dir).where(
        (F.col("reviews") >= min_reviews) & F.col("avg_stars").isNotNull()
    )
    places = read_source(spark, source_dir, "business").select(
        "business_id", "name", normalize("city").alias("city")
    ).where(F.col("city").isNotNull())
    eligible = stats.join(places, "business_id", "inner")
    ranked = top_k_per_group(
        eligible,
        ["city"],
        [F.col("avg_stars").desc(), F.col("reviews").desc(), F.col("business_id").asc()],
        k,
        ["business_id"],
    )
    return ranked.select("city", "rank", "business_id", "name", "reviews", "avg_stars")


def review_velocity_by_business(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per business and calendar week (Monday start) with reviews: the week's
    latest-version reviews, those of the week before (0 when it had none) and
    the change, to spot sudden bursts. The previous week is found by an
    equi-join on (business, week shifted by seven days), not a running
    window, so a gap week counts as zero."""
    latest = _latest(spark, source_dir).where(F.col("date").isNotNull())
    weekly = latest.groupBy(
        "business_id", F.to_date(F.date_trunc("week", F.col("date"))).alias("week")
    ).agg(F.count(F.lit(1)).alias("reviews"))
    before = weekly.select(
        "business_id", F.date_add("week", 7).alias("week"), F.col("reviews").alias("previous_week_reviews")
    )
    joined = weekly.join(before, ["business_id", "week"], "left")
    previous = F.coalesce("previous_week_reviews", F.lit(0)).cast("long")
    return joined.select(
        "business_id", "week", "reviews", previous.alias("previous_week_reviews"),
        (F.col("reviews") - previous).alias("change"),
    )


def business_review_count_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared review count of each business against distinct delivered review_ids."""
    observed = _reviews(spark, source_dir).groupBy("business_id").agg(
        F.count_distinct("review_id").alias("observed")
    )
    business = read_source(spark, source_dir, "business").select(
        "business_id", F.col("review_count").alias("declared")
    )
    joined = business.join(observed, "business_id", "left")
    return joined.select(
        "business_id",
        "declared",
        F.coalesce("observed", F.lit(0)).cast("long").alias("observed"),
        (F.col("declared") - F.coalesce("observed", F.lit(0))).alias("difference"),
    )


def user_review_count_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Declared review count and mean stars of each reviewer against delivered reviews."""
    observed = _latest(spark, source_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("observed_count"), F.avg("stars").alias("observed_avg")
    )
    reviewer = read_source(spark, source_dir, "reviewer").select(
        "user_id",
        F.col("review_count").alias("declared_count"),
        F.col("average_stars").alias("declared_avg"),
    )
    joined = reviewer.join(observed, "user_id", "left")
    return joined.select(
        "user_id",
        "declared_count",
        F.coalesce("observed_count", F.lit(0)).cast("long").alias("observed_count"),
        "declared_avg",
        "observed_avg",
    )


def elite_review_share(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per year, the share of latest-version reviews written by that year's elite users."""
    latest = _latest(spark, source_dir).where(F.col("date").isNotNull())
    per_user_year = latest.groupBy("user_id", F.year("date").cast("int").alias("year")).agg(
        F.count(F.lit(1)).alias("n")
    )
    elite = conformed_elite_years(read_source(spark, source_dir, "elite_year")).withColumn(
        "_elite", F.lit(1)
    )
    joined = per_user_year.join(elite, ["user_id", "year"], "left")
    return joined.groupBy("year").agg(
        F.sum("n").cast("long").alias("reviews"),
        F.sum(F.when(F.col("_elite") == 1, F.col("n")).otherwise(0)).cast("long").alias("elite_reviews"),
    ).withColumn("elite_share", F.col("elite_reviews") / F.col("reviews"))


# ---------------------------------------------------------------- integrity

def review_duplicate_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """review_ids delivered more than once, with row and version counts."""
    return duplicate_report(_reviews(spark, source_dir))


def review_orphan_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review rows and distinct ids pointing to unknown users or businesses.

    Reviews are first counted per id (partial aggregation absorbs hot ids), so
    the anti joins compare id lists, not review rows."""
    review = _reviews(spark, source_dir)

    def orphans(check: str, key: str, dim: DataFrame) -> DataFrame:
        per_id = review.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        missing = per_id.join(dim.select(key), key, "left_anti")
        return missing.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("review_rows"),
            F.count(F.lit(1)).alias("distinct_ids"),
        ).select(F.lit(check).alias("check"), "review_rows", "distinct_ids")

    users = read_source(spark, source_dir, "reviewer")
    business = read_source(spark, source_dir, "business")
    return orphans("unknown_user", "user_id", users).unionByName(
        orphans("unknown_business", "business_id", business)
    )


# ---------------------------------------------------------------- terms and estimates

def top_review_terms_by_stars(spark: SparkSession, source_dir: str, k: int = 50) -> DataFrame:
    """The ``k`` most frequent letter terms of latest-version reviews per star value."""
    latest = _latest(spark, source_dir, carry=("text",)).where(F.col("stars").isNotNull())
    counted = term_counts(latest, ["stars"])
    ranked = top_k_per_group(
        counted, ["stars"], [F.col("occurrences").desc(), F.col("term").asc()], k, ["term"]
    )
    return ranked.select("stars", "rank", "term", "occurrences", "reviews")


def approx_distinct_reviewers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct reviewers per business, from mergeable HLL sketches."""
    return _reviews(spark, source_dir).groupBy("business_id").agg(
        approx_distinct("user_id").cast("long").alias("reviewers")
    )


def approx_review_length_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile of review length per star value."""
    review = _reviews(spark, source_dir).withColumn("length", F.length("text"))
    latest = latest_versions(review, carry=("length",))
    q = F.percentile_approx("length", [0.5, 0.9, 0.99], 10000)
    return latest.groupBy("stars").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "stars",
        "n",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def approx_most_reviewed_businesses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Businesses holding more than about 0.75% of review rows, with estimated
    counts, from one pass with a frequent-items sketch."""
    return heavy_hitters(_reviews(spark, source_dir).select("business_id"), "business_id")


# ---------------------------------------------------------------- the same results as DuckDB SQL

# The latest version of each review: latest date first (NULL last), then the
# other fact columns, the same preference the Spark reduction applies.
LATEST_REVIEWS_CTE = """
WITH latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY review_id
      ORDER BY date DESC NULLS LAST, stars DESC NULLS LAST, useful DESC NULLS LAST,
               funny DESC NULLS LAST, cool DESC NULLS LAST, user_id DESC NULLS LAST,
               business_id DESC NULLS LAST) AS rn
    FROM review) WHERE rn = 1
)
"""

REVIEW_FACT_UPSERT_SQL = LATEST_REVIEWS_CTE + """
SELECT review_id, business_id, user_id, CAST(date AS DATE) AS date, stars,
       TRY_CAST(useful AS INTEGER) AS useful, TRY_CAST(funny AS INTEGER) AS funny,
       TRY_CAST(cool AS INTEGER) AS cool
FROM latest
"""

BUSINESS_REVIEW_STATS_SQL = LATEST_REVIEWS_CTE + """
SELECT business_id, count(*) AS reviews, avg(stars) AS avg_stars,
       min(CAST(date AS DATE)) AS first_day, max(CAST(date AS DATE)) AS last_day
FROM latest GROUP BY business_id
"""

MONTHLY_REVIEWS_BY_CITY_SQL = LATEST_REVIEWS_CTE + """
SELECT trim(lower(b.city), ' ') AS city, CAST(date_trunc('month', l.date) AS DATE) AS month,
       count(*) AS reviews, avg(l.stars) AS avg_stars
FROM latest l LEFT JOIN business b ON l.business_id = b.business_id
WHERE l.date IS NOT NULL
GROUP BY 1, 2
"""

TOP_RATED_PER_CITY_SQL = LATEST_REVIEWS_CTE + """
, stats AS (
  SELECT business_id, count(*) AS reviews, avg(stars) AS avg_stars FROM latest GROUP BY 1
), eligible AS (
  SELECT trim(lower(b.city), ' ') AS city, s.business_id, b.name, s.reviews, s.avg_stars
  FROM stats s JOIN business b ON s.business_id = b.business_id
  WHERE b.city IS NOT NULL AND s.reviews >= 20 AND s.avg_stars IS NOT NULL
), ranked AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY city
           ORDER BY avg_stars DESC, reviews DESC, business_id) AS INTEGER) AS rank
  FROM eligible
)
SELECT city, rank, business_id, name, reviews, avg_stars FROM ranked WHERE rank <= 10
"""

REVIEW_VELOCITY_BY_BUSINESS_SQL = LATEST_REVIEWS_CTE + """
, weekly AS (
  SELECT business_id, CAST(date_trunc('week', date) AS DATE) AS week, count(*) AS reviews
  FROM latest WHERE date IS NOT NULL GROUP BY ALL
)
SELECT w.business_id, w.week, w.reviews, coalesce(p.reviews, 0) AS previous_week_reviews,
       w.reviews - coalesce(p.reviews, 0) AS change
FROM weekly w LEFT JOIN weekly p
  ON p.business_id = w.business_id AND p.week + INTERVAL 7 DAY = w.week
"""

BUSINESS_REVIEW_COUNT_RECONCILIATION_SQL = """
SELECT b.business_id, b.review_count AS declared, coalesce(o.observed, 0) AS observed,
       b.review_count - coalesce(o.observed, 0) AS difference
FROM business b LEFT JOIN (
  SELECT business_id, count(DISTINCT review_id) AS observed FROM review GROUP BY 1
) o ON b.business_id = o.business_id
"""

USER_REVIEW_COUNT_RECONCILIATION_SQL = LATEST_REVIEWS_CTE + """
SELECT u.user_id, u.review_count AS declared_count, coalesce(o.n, 0) AS observed_count,
       u.average_stars AS declared_avg, o.a AS observed_avg
FROM reviewer u LEFT JOIN (
  SELECT user_id, count(*) AS n, avg(stars) AS a FROM latest GROUP BY 1
) o ON u.user_id = o.user_id
"""

ELITE_REVIEW_SHARE_SQL = LATEST_REVIEWS_CTE + """
, elite AS (
  SELECT DISTINCT user_id, CAST(trim(year, ' ') AS INTEGER) AS year FROM elite_year
  WHERE regexp_full_match(trim(year, ' '), '[0-9]{4}')
), r AS (
  SELECT user_id, CAST(year(date) AS INTEGER) AS year FROM latest WHERE date IS NOT NULL
)
SELECT r.year, count(*) AS reviews, count(e.user_id) AS elite_reviews,
       count(e.user_id) / count(*) AS elite_share
FROM r LEFT JOIN elite e ON r.user_id = e.user_id AND r.year = e.year
GROUP BY r.year
"""

REVIEW_DUPLICATE_REPORT_SQL = """
SELECT review_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS versions, max(date) AS latest_date
FROM (SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, date, count(*) AS n
      FROM review GROUP BY ALL)
GROUP BY review_id HAVING sum(n) > 1
"""

REVIEW_ORPHAN_REPORT_SQL = """
SELECT 'unknown_user' AS "check", count(*) AS review_rows, count(DISTINCT r.user_id) AS distinct_ids
FROM review r WHERE r.user_id NOT IN (SELECT user_id FROM reviewer WHERE user_id IS NOT NULL)
UNION ALL
SELECT 'unknown_business', count(*), count(DISTINCT r.business_id)
FROM review r WHERE r.business_id NOT IN (SELECT business_id FROM business WHERE business_id IS NOT NULL)
"""
