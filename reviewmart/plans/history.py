"""Reviews over time: the versions of edited reviews, reviewers who stay active,
and totals of current reviews by region."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reviewmart.plans.warehouse import typed_business_table
from reviewmart.sources import read_source


def review_versions(review: DataFrame) -> DataFrame:
    """One row per version of a review, numbered by date, with the time it was valid.

    Rows with the same review_id and date are one version, and rows without a
    date are together the earliest. Of differing values within a version, the
    smallest ids and the largest figures count, so arrival order doesn't matter."""
    versions = review.groupBy("review_id", "date").agg(
        F.min("user_id").alias("user_id"), F.min("business_id").alias("business_id"),
        F.max("stars").alias("stars"), F.max("useful").alias("useful"),
    )
    by_date = Window.partitionBy("review_id").orderBy(F.col("date").asc_nulls_first())
    return versions.select(
        "review_id", F.row_number().over(by_date).alias("version"), "user_id", "business_id", "stars", "useful",
        F.col("date").alias("valid_from"), F.lead("date").over(by_date).alias("valid_to"),
        F.lead(F.lit(1)).over(by_date).isNull().alias("is_current"),
    )


def review_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """History of edited reviews, for reports as of any past day."""
    return review_versions(read_source(spark, source_dir, "review"))


def retention(review: DataFrame) -> DataFrame:
    """Share of reviewers who are active again n months after their first review,
    by the month of that review.

    A user's months are collected in one array, which holds at most one entry for
    each calendar month of the data, however many reviews the user writes."""
    month = F.trunc(F.to_date("date"), "month")
    users = review.where(F.col("date").isNotNull()).groupBy("user_id").agg(F.collect_set(month).alias("months"))
    active = users.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    since = (F.year("month") - F.year("cohort")) * 12 + F.month("month") - F.month("cohort")
    counts = active.groupBy("cohort", since.cast("int").alias("months_since")).agg(F.count(F.lit(1)).alias("active_users"))
    # Every user of a cohort is active in its first month, so that is the largest count.
    size = F.max("active_users").over(Window.partitionBy("cohort"))
    return counts.select(
        "cohort", "months_since", size.alias("cohort_size"), "active_users",
        (F.col("active_users") / size).alias("retention"),
    )


def reviewer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Reviewers who stay active in the months after their first review, by starting month."""
    return retention(read_source(spark, source_dir, "review"))


def region_totals(review: DataFrame, business: DataFrame) -> DataFrame:
    """Totals of current reviews: over everything (level 0), by state (1), by state
    and city (2), and by state, city and business type (3).

    Reviews are first counted per user and business, which the subtotals then
    share. Level 0 is an aggregation of its own, as it has a row even without reviews."""
    places = typed_business_table(business).select(
        "business_id", F.trim(F.lower("state")).alias("state"), F.trim(F.lower("city")).alias("city"), "type"
    )
    current = review_versions(review).where("is_current")
    pairs = current.groupBy("business_id", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("stars").alias("stars"), F.count("stars").alias("rated")
    )
    placed = pairs.join(places, "business_id")
    totals = [
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("reviews"),
        F.count_distinct("user_id").alias("reviewers"), F.count_distinct("business_id").alias("businesses"),
        F.try_divide(F.sum("stars"), F.sum("rated")).alias("avg_stars"),
    ]
    names = ["state", "city", "type"]
    whole = placed.agg(*totals).select(F.lit(0).alias("level"), *(F.lit(None).cast("string").alias(c) for c in names), "*")
    # Bits of the grouping id mark the columns that a subtotal leaves out.
    level = F.lit(3) - F.bit_count("left_out")
    parts = placed.rollup(*names).agg(F.grouping_id().alias("left_out"), *totals).where("left_out < 7")
    return whole.unionByName(parts.withColumn("level", level.cast("int")).drop("left_out"))


def review_totals_by_region(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review totals with subtotals by state, city and business type."""
    return region_totals(read_source(spark, source_dir, "review"), read_source(spark, source_dir, "business"))


# ---------------------------------------------------------------- the same results as DuckDB SQL

REVIEW_VERSION_HISTORY_SQL = """
WITH versions AS (
  SELECT review_id, date, min(user_id) AS user_id, min(business_id) AS business_id,
         max(stars) AS stars, max(useful) AS useful
  FROM review GROUP BY review_id, date
)
SELECT review_id, CAST(row_number() OVER w AS INTEGER) AS version, user_id, business_id, stars, useful,
       date AS valid_from, lead(date) OVER w AS valid_to, lead(1) OVER w IS NULL AS is_current
FROM versions WINDOW w AS (PARTITION BY review_id ORDER BY date NULLS FIRST)
"""

REVIEWER_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT user_id, CAST(date_trunc('month', date) AS DATE) AS month FROM review WHERE date IS NOT NULL
), cohorts AS (
  SELECT user_id, min(month) AS cohort FROM active GROUP BY user_id
), sizes AS (
  SELECT cohort, count(*) AS cohort_size FROM cohorts GROUP BY cohort
)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_since, any_value(cohort_size) AS cohort_size,
       count(*) AS active_users, count(*) / any_value(cohort_size) AS retention
FROM active JOIN cohorts USING (user_id) JOIN sizes USING (cohort)
GROUP BY cohort, months_since
"""

REVIEW_TOTALS_BY_REGION_SQL = """
WITH versions AS (
""" + REVIEW_VERSION_HISTORY_SQL + """
), placed AS (
  SELECT v.review_id, v.user_id, v.business_id, v.stars, trim(lower(b.state), ' ') AS state, trim(lower(b.city), ' ') AS city,
         trim(lower(string_split(substr(b.categories, 1, 255), ',')[1]), ' ') AS type
  FROM versions v JOIN business b ON v.business_id = b.business_id WHERE v.is_current
)
SELECT CAST(3 - bit_count(CAST(GROUPING(state, city, type) AS INTEGER)) AS INTEGER) AS level, state, city, type,
       count(*) AS reviews, count(DISTINCT user_id) AS reviewers, count(DISTINCT business_id) AS businesses,
       avg(stars) AS avg_stars
FROM placed GROUP BY GROUPING SETS ((), (state), (state, city), (state, city, type))
"""
