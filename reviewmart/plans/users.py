"""Reviewer jobs: elite-year conformance, sign-up quarantine and the per-user
activity profile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart.functions.dates import parse_day
from reviewmart.operators.graph import degrees, undirected_edges
from reviewmart.operators.reviews import latest_versions
from reviewmart.sources import read_source
from reviewmart.workspace import fresh_dir

_FOUR_DIGITS = r"^[0-9]{4}\z"


def conformed_elite_years(elite_year: DataFrame) -> DataFrame:
    """Distinct (user_id, year) with year exactly four ASCII digits after
    removing outer spaces, as an integer."""
    year = F.trim(F.col("year"))
    return (
        elite_year.where(year.rlike(_FOUR_DIGITS))
        .select("user_id", year.cast("int").alias("year"))
        .distinct()
    )


def elite_year_rejects(elite_year: DataFrame) -> DataFrame:
    """Elite rows whose year is NULL or not a four-digit year, with a reason."""
    year = F.trim(F.col("year"))
    bad = elite_year.where(F.col("year").isNull() | ~year.rlike(_FOUR_DIGITS))
    return bad.select(
        "user_id", "year",
        F.when(F.col("year").isNull(), F.lit("null_year")).otherwise(F.lit("not_a_year")).alias("reason"),
    )


def conform_elite_years(elite_year: DataFrame, quarantine_path: str) -> DataFrame:
    """Write rejected rows to ``quarantine_path`` (which must not exist yet)
    and return the conformed rows."""
    elite_year_rejects(elite_year).write.mode("errorifexists").parquet(quarantine_path)
    return conformed_elite_years(elite_year)


def elite_year_conform(spark: SparkSession, source_dir: str) -> DataFrame:
    """Elite years as integers, one row per user and year; bad years quarantined."""
    return conform_elite_years(
        read_source(spark, source_dir, "elite_year"), fresh_dir(spark, "elite-quarantine")
    )


def signup_rejects(reviewer: DataFrame) -> DataFrame:
    """Reviewers whose sign-up text is present but not a readable date."""
    return reviewer.where(
        F.col("yelping_since").isNotNull() & parse_day(F.col("yelping_since")).isNull()
    ).select("user_id", "yelping_since")


def reviewer_signup_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quarantine reviewers with unreadable sign-up text and return them."""
    path = fresh_dir(spark, "signup-quarantine")
    signup_rejects(read_source(spark, source_dir, "reviewer")).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def user_activity_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One profile row per reviewer: latest-version reviews, mean stars, last
    review day, elite years, distinct friends and tips.

    Each activity is first aggregated per user_id on its own (partial
    aggregation absorbs the most active users), then the per-user figures are
    joined to the reviewer table, so every join is user-sized."""
    reviewer = read_source(spark, source_dir, "reviewer").select("user_id")
    reviews = latest_versions(read_source(spark, source_dir, "review")).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("stars").alias("avg_stars"),
        F.max(F.to_date("date")).alias("last_review_day"),
    )
    elite = conformed_elite_years(read_source(spark, source_dir, "elite_year")).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("elite_years")
    )
    friends = degrees(undirected_edges(read_source(spark, source_dir, "friend_edge"))).select(
        F.col("node").alias("user_id"), F.col("degree").alias("friends")
    )
    tips = read_source(spark, source_dir, "tip").groupBy("user_id").agg(F.count(F.lit(1)).alias("tips"))
    joined = (
        reviewer.join(reviews, "user_id", "left")
        .join(elite, "user_id", "left")
        .join(friends, "user_id", "left")
        .join(tips, "user_id", "left")
    )
    zero = F.lit(0).cast("long")
    return joined.select(
        "user_id",
        F.coalesce("reviews", zero).cast("long").alias("reviews"),
        "avg_stars",
        "last_review_day",
        F.coalesce("elite_years", zero).cast("long").alias("elite_years"),
        F.coalesce("friends", zero).cast("long").alias("friends"),
        F.coalesce("tips", zero).cast("long").alias("tips"),
    )


# ---------------------------------------------------------------- the same results as DuckDB SQL

ELITE_YEAR_CONFORM_SQL = """
SELECT DISTINCT user_id, CAST(trim(year, ' ') AS INTEGER) AS year FROM elite_year
WHERE regexp_full_match(trim(year, ' '), '[0-9]{4}')
"""

REVIEWER_SIGNUP_REJECTS_SQL = """
SELECT user_id, yelping_since FROM reviewer
WHERE yelping_since IS NOT NULL AND (CASE
  WHEN regexp_full_match(yelping_since, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(yelping_since AS DATE)
  WHEN regexp_full_match(yelping_since, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
       THEN CAST(TRY_STRPTIME(yelping_since, '%Y-%m-%d %H:%M:%S') AS DATE)
END) IS NULL
"""
