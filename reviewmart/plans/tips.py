"""Tip and check-in jobs: conformance with quarantine, activity per business,
busy-time profiles and rejected check-in tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart.functions.casts import to_int
from reviewmart.functions.dates import parse_day, parse_timestamp, weekday_name
from reviewmart.functions.hours import day_range
from reviewmart.schemas import WEEKDAYS
from reviewmart.sources import read_source
from reviewmart.workspace import fresh_dir

_TIP_TEXT_COLUMNS = ["business_id", "user_id", "text", "date", "compliment_count"]


def conform_tips(tip: DataFrame) -> DataFrame:
    """Tips with a typed time and compliment count; unreadable text gives NULL."""
    return tip.select(
        "business_id", "user_id", "text",
        parse_timestamp(F.col("date")).alias("date"),
        to_int(F.col("compliment_count")).alias("compliment_count"),
    )


def split_tips(tip: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good rows conformed, rejected rows as text with a reason)."""
    ts = parse_timestamp(F.col("date"))
    count = to_int(F.col("compliment_count"))
    reason = (
        F.when(ts.isNull() & count.isNull(), F.lit("date_and_compliment_count"))
        .when(ts.isNull(), F.lit("date"))
        .when(count.isNull(), F.lit("compliment_count"))
    )
    flagged = tip.withColumn("reason", reason)
    good = conform_tips(flagged.where(F.col("reason").isNull()))
    bad = flagged.where(F.col("reason").isNotNull()).select(*_TIP_TEXT_COLUMNS, "reason")
    return good, bad


def load_tips(tip: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Write conformed tips to ``table_path`` and rejects to ``quarantine_path``
    (neither may exist yet); return the stored good rows."""
    good, bad = split_tips(tip)
    good.write.mode("errorifexists").parquet(table_path)
    bad.write.mode("errorifexists").parquet(quarantine_path)
    return good.sparkSession.read.parquet(table_path)


def tip_conform(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tips conformed to typed time and compliment count."""
    return conform_tips(read_source(spark, source_dir, "tip"))


def tip_load_with_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load readable tips; quarantine the rest with a reason."""
    base = fresh_dir(spark, "tip-load")
    return load_tips(read_source(spark, source_dir, "tip"), f"{base}/tip", f"{base}/tip_quarantine")


def tip_activity_by_business(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per business: tips, distinct tipping users, compliments, first and last tip."""
    tips = conform_tips(read_source(spark, source_dir, "tip"))
    return tips.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("tips"),
        F.count_distinct("user_id").alias("users"),
        F.coalesce(F.sum("compliment_count"), F.lit(0)).cast("long").alias("compliments"),
        F.min("date").alias("first_tip"),
        F.max("date").alias("last_tip"),
    )


def _checkin_pieces(checkin: DataFrame) -> DataFrame:
    return checkin.select("business_id", F.explode(F.transform(F.split("date", ",", -1), lambda piece: F.trim(piece))).alias("token"))


def checkin_token_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check-in list entries that are not valid times, counted per business."""
    pieces = _checkin_pieces(read_source(spark, source_dir, "checkin"))
    bad = pieces.where(parse_day(F.col("token")).isNull())
    return bad.groupBy("business_id", "token").agg(F.count(F.lit(1)).alias("occurrences"))


def checkin_weekday_hour_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check-ins per business, weekday and hour of day."""
    pieces = _checkin_pieces(read_source(spark, source_dir, "checkin"))
    ts = parse_timestamp(F.col("token"), accept_t=False, accept_day=False)
    # Day and hour are taken from the text: as timestamps, times that a clock
    # change skips would move to another hour.
    day, hour = F.to_date(F.substring("token", 1, 10)), F.substring("token", 12, 2).cast("int")
    return pieces.where(ts.isNotNull()).groupBy(
        "business_id", weekday_name(day).alias("day_of_week"), hour.alias("hour")
    ).agg(F.count(F.lit(1)).alias("checkins"))


def outside_hours(business: DataFrame, checkin: DataFrame) -> DataFrame:
    """Check-ins per business with readable opening hours, and how many of them
    fall outside these hours.

    Check-ins are first counted per business and minute of the week, so that the
    join sees at most 10,080 rows of even the busiest business."""
    week = 7 * 1440
    pieces = _checkin_pieces(checkin)
    pieces = pieces.where(parse_timestamp(F.col("token"), accept_t=False, accept_day=False).isNotNull())
    minute = (
        F.weekday(F.substring("token", 1, 10).try_cast("date")) * 1440
        + F.substring("token", 12, 2).try_cast("int") * 60 + F.substring("token", 15, 2).try_cast("int")
    )
    counts = pieces.groupBy("business_id", minute.alias("minute")).agg(F.count(F.lit(1)).alias("n"))
    readable, is_open = F.col("hours").isNotNull(), F.lit(False)
    listed = []
    for i, day in enumerate(WEEKDAYS):
        start, minutes = day_range(F.col(f"hours.{day}"))
        readable &= F.col(f"hours.{day}").isNull() | minutes.isNotNull()
        listed += [(start + i * 1440).alias(f"start_{i}"), minutes.alias(f"minutes_{i}")]
        is_open |= F.coalesce(F.pmod(F.col("minute") - F.col(f"start_{i}"), F.lit(week)) < F.col(f"minutes_{i}"), F.lit(False))
    hours = business.where(readable).select("business_id", *listed)
    zero = F.lit(0).cast("long")
    return hours.join(counts, "business_id", "left").groupBy("business_id").agg(
        F.coalesce(F.sum("n"), zero).alias("checkins"),
        F.coalesce(F.sum(F.when(~is_open, F.col("n"))), zero).alias("outside"),
    )


def checkins_outside_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Businesses whose listed hours may be wrong: check-ins made while they should be closed."""
    return outside_hours(read_source(spark, source_dir, "business"), read_source(spark, source_dir, "checkin"))


# ---------------------------------------------------------------- the same results as DuckDB SQL

_TIP_CONFORM_SELECT = """
SELECT business_id, user_id, text,
       CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN TRY_STRPTIME(replace(date, 'T', ' '), '%Y-%m-%d %H:%M:%S')
            WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN CAST(TRY_CAST(date AS DATE) AS TIMESTAMP)
       END AS date,
       CASE WHEN regexp_full_match(trim(compliment_count, ' '), '[0-9]+(\\.0+)?')
            THEN TRY_CAST(regexp_extract(trim(compliment_count, ' '), '^[0-9]+') AS INTEGER)
       END AS compliment_count
FROM tip
"""

TIP_CONFORM_SQL = _TIP_CONFORM_SELECT

TIP_LOAD_WITH_QUARANTINE_SQL = (
    "SELECT * FROM (" + _TIP_CONFORM_SELECT + ") WHERE date IS NOT NULL AND compliment_count IS NOT NULL"
)

TIP_ACTIVITY_BY_BUSINESS_SQL = """
SELECT business_id, count(*) AS tips, count(DISTINCT user_id) AS users,
       CAST(coalesce(sum(compliment_count), 0) AS BIGINT) AS compliments,
       min(date) AS first_tip, max(date) AS last_tip
FROM (""" + _TIP_CONFORM_SELECT + """) GROUP BY business_id
"""

_CHECKIN_TOKENS = """
WITH pieces AS (
  SELECT business_id, trim(unnest(string_split(date, ',')), ' ') AS token FROM checkin
), parsed AS (
  SELECT business_id, token,
         CASE WHEN regexp_full_match(token, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(token AS DATE)
              WHEN regexp_full_match(token, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                   THEN CAST(TRY_STRPTIME(token, '%Y-%m-%d %H:%M:%S') AS DATE)
         END AS day,
         CASE WHEN regexp_full_match(token, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                   THEN TRY_STRPTIME(token, '%Y-%m-%d %H:%M:%S')
         END AS ts
  FROM pieces
)
"""

CHECKIN_TOKEN_REJECTS_SQL = _CHECKIN_TOKENS + """
SELECT business_id, token, count(*) AS occurrences FROM parsed WHERE day IS NULL GROUP BY 1, 2
"""

CHECKIN_WEEKDAY_HOUR_PROFILE_SQL = _CHECKIN_TOKENS + """
SELECT business_id, dayname(ts) AS day_of_week, CAST(hour(ts) AS INTEGER) AS hour, count(*) AS checkins
FROM parsed WHERE ts IS NOT NULL GROUP BY 1, 2, 3
"""
