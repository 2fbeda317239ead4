"""Data-quality jobs: a profile of every raw source, the pre-load contract
check of the flat business table, and the per-business scorecard."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart import schemas
from reviewmart.plans.reviews import business_review_stats_of
from reviewmart.functions.hours import weekly_open_minutes
from reviewmart.operators.categories import first_token
from reviewmart.plans.warehouse import checkin_table, wide_business_table
from reviewmart.sources import read_source
from reviewmart.sources.tables import source_path


def profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per top-level column: position, type, row count and NULL count,
    from a single aggregation pass over the table."""
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(f.name).isNull()).alias(f"_n{i}") for i, f in enumerate(fields)],
    )
    stacked = F.array(*[
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"_n{i}").alias("null_count"),
        )
        for i, f in enumerate(fields)
    ])
    return counts.select(F.col("_rows").alias("row_count"), F.explode(stacked).alias("c")).select(
        F.lit(table_name).alias("table_name"),
        "c.column_name",
        F.col("c.position").cast("int").alias("position"),
        "c.data_type",
        "row_count",
        F.col("c.null_count").cast("long").alias("null_count"),
    )


def source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile of every column of the seven raw sources, as their files store them."""
    frames = [profile(spark.read.parquet(source_path(source_dir, name)), name) for name in schemas.SOURCES]
    return reduce(DataFrame.unionByName, frames)


def contract_violations(df: DataFrame, key: str, widths: dict[str, int]) -> DataFrame:
    """Rows breaking the target's key and column widths, per rule and column.

    Widths are in characters. NULL values are never too long. All rules come
    from one aggregation; the distinct key count is exact."""
    aggs = [
        F.count_if(F.col(key).isNull()).alias("null_key"),
        (F.count(key) - F.count_distinct(key)).alias("repeated_key"),
    ]
    aggs += [F.count_if(F.length(c) > w).alias(f"too_long_{c}") for c, w in widths.items()]
    counts = df.agg(*aggs)
    rows = [F.struct(F.lit("null_key").alias("rule"), F.lit(key).alias("column_name"), F.col("null_key").alias("v")),
            F.struct(F.lit("repeated_key").alias("rule"), F.lit(key).alias("column_name"), F.col("repeated_key").alias("v"))]
    rows += [
        F.struct(F.lit("too_long").alias("rule"), F.lit(c).alias("column_name"), F.col(f"too_long_{c}").alias("v"))
        for c in widths
    ]
    return counts.select(F.explode(F.array(*rows)).alias("r")).select(
        "r.rule", "r.column_name", F.col("r.v").cast("long").alias("violations")
    )


def target_contract_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pre-load check of the flat business table against its key and widths."""
    wide = wide_business_table(read_source(spark, source_dir, "business"))
    return contract_violations(wide, "business_id", schemas.BUSINESS_WIDE_WIDTHS)


def business_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per business: type, review figures, check-ins, tips and weekly
    opening minutes. Every input is first reduced to one row per business_id,
    so the joins are all business-sized."""
    business = read_source(spark, source_dir, "business")
    _, weekly_minutes = weekly_open_minutes(F.col("hours"))
    # Type and opening minutes come from one projection of one business scan.
    profile_of_business = business.select(
        "business_id", first_token(F.col("categories")).alias("type"), weekly_minutes.alias("weekly_open_minutes")
    )
    stats = business_review_stats_of(read_source(spark, source_dir, "review")).select(
        "business_id", "reviews", "avg_stars"
    )
    checkins = (
        checkin_table(read_source(spark, source_dir, "checkin"))
        .where(F.col("checkin_date").isNotNull())
        .groupBy("business_id")
        .agg(F.count(F.lit(1)).alias("checkins"))
    )
    tips = read_source(spark, source_dir, "tip").groupBy("business_id").agg(F.count(F.lit(1)).alias("tips"))
    joined = (
        profile_of_business.join(stats, "business_id", "left")
        .join(checkins, "business_id", "left")
        .join(tips, "business_id", "left")
    )
    zero = F.lit(0).cast("long")
    return joined.select(
        "business_id", "type",
        F.coalesce("reviews", zero).cast("long").alias("reviews"),
        "avg_stars",
        F.coalesce("checkins", zero).cast("long").alias("checkins"),
        F.coalesce("tips", zero).cast("long").alias("tips"),
        "weekly_open_minutes",
    )


# ---------------------------------------------------------------- the same results as DuckDB SQL

TARGET_CONTRACT_CHECK_SQL = """
WITH w AS (
  SELECT business_id, name, address, city, state, postal_code, categories,
         hours.Monday AS monday_hours, hours.Tuesday AS tuesday_hours,
         hours.Wednesday AS wednesday_hours, hours.Thursday AS thursday_hours,
         hours.Friday AS friday_hours, hours.Saturday AS saturday_hours, hours.Sunday AS sunday_hours
  FROM business
)
SELECT 'null_key' AS rule, 'business_id' AS column_name, count(*) FILTER (WHERE business_id IS NULL) AS violations FROM w
UNION ALL SELECT 'repeated_key', 'business_id', count(business_id) - count(DISTINCT business_id) FROM w
UNION ALL SELECT 'too_long', 'business_id', count(*) FILTER (WHERE length(business_id) > 255) FROM w
UNION ALL SELECT 'too_long', 'name', count(*) FILTER (WHERE length(name) > 255) FROM w
UNION ALL SELECT 'too_long', 'address', count(*) FILTER (WHERE length(address) > 255) FROM w
UNION ALL SELECT 'too_long', 'city', count(*) FILTER (WHERE length(city) > 100) FROM w
UNION ALL SELECT 'too_long', 'state', count(*) FILTER (WHERE length(state) > 100) FROM w
UNION ALL SELECT 'too_long', 'postal_code', count(*) FILTER (WHERE length(postal_code) > 20) FROM w
UNION ALL SELECT 'too_long', 'categories', count(*) FILTER (WHERE length(categories) > 1000) FROM w
UNION ALL SELECT 'too_long', 'monday_hours', count(*) FILTER (WHERE length(monday_hours) > 50) FROM w
UNION ALL SELECT 'too_long', 'tuesday_hours', count(*) FILTER (WHERE length(tuesday_hours) > 50) FROM w
UNION ALL SELECT 'too_long', 'wednesday_hours', count(*) FILTER (WHERE length(wednesday_hours) > 50) FROM w
UNION ALL SELECT 'too_long', 'thursday_hours', count(*) FILTER (WHERE length(thursday_hours) > 50) FROM w
UNION ALL SELECT 'too_long', 'friday_hours', count(*) FILTER (WHERE length(friday_hours) > 50) FROM w
UNION ALL SELECT 'too_long', 'saturday_hours', count(*) FILTER (WHERE length(saturday_hours) > 50) FROM w
UNION ALL SELECT 'too_long', 'sunday_hours', count(*) FILTER (WHERE length(sunday_hours) > 50) FROM w
"""
