"""Star-schema tables: the review fact, the business, user, date and location
dimensions, and the friend and elite link tables.

Every builder is one projection (plus a join or a distinct where the table
needs it), so Catalyst prunes unread columns at the Parquet scan and keeps the
casts inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reviewmart.functions.casts import to_double, to_int
from reviewmart.functions.dates import date_key, date_parts, parse_day, weekday_name
from reviewmart.functions.hours import weekly_open_minutes
from reviewmart.functions.keys import surrogate_key
from reviewmart.functions.nested import flatten_hours, map_to_json, text_map
from reviewmart.functions.text import truncate
from reviewmart.operators.categories import category_counts, category_tokens, first_token, most_frequent_category
from reviewmart.operators.reviews import fact_columns
from reviewmart.sources import read_source

BUSINESS_COLUMNS = [
    "business_id", "name", "city", "state", "postal_code",
    "latitude", "longitude", "categories", "stars", "review_count",
]


# ---------------------------------------------------------------- builders

def fact_table(review: DataFrame) -> DataFrame:
    """One typed fact row per delivered review row; nothing filtered or merged."""
    return fact_columns(review)


def business_table(business: DataFrame, width: int = 255) -> DataFrame:
    """Ten typed business columns; categories cut to ``width`` characters."""
    return business.select(
        "business_id", "name", "city", "state", "postal_code",
        to_double("latitude").alias("latitude"),
        to_double("longitude").alias("longitude"),
        truncate("categories", width).alias("categories"),
        to_double("stars").alias("stars"),
        F.col("review_count").cast("long").alias("review_count"),
    )


def typed_business_table(business: DataFrame, width: int = 255, strategy: str = "first") -> DataFrame:
    """The business dimension plus ``type``, one category label per business.

    ``strategy="first"`` labels a business with its first listed category,
    normalised. The label comes from the row's own list, so this is a single
    map-only projection: no explode, aggregation or join.

    ``strategy="most_frequent"`` labels it with its listed category that is
    most frequent over all businesses (``unknown`` when none is usable). That
    needs the global counts, one aggregation keyed by business_id, and a join
    back to the dimension."""
    base = business_table(business, width)
    if strategy == "first":
        return base.withColumn("type", first_token(F.col("categories"), width))
    if strategy == "most_frequent":
        counts = category_counts(category_tokens(business, width))
        labels = most_frequent_category(business, counts, width)
        return base.join(labels, "business_id", "left").select(*base.columns, "type")
    raise ValueError(f"unknown labelling strategy {strategy!r}")


def user_table(reviewer: DataFrame) -> DataFrame:
    """Six typed user columns; the sign-up text parsed to a date."""
    return reviewer.select(
        "user_id", "name",
        to_int("review_count", reviewer.schema["review_count"].dataType).alias("review_count"),
        to_double("average_stars").alias("average_stars"),
        parse_day(F.col("yelping_since")).alias("yelping_since"),
        to_int("fans", reviewer.schema["fans"].dataType).alias("fans"),
    )


def date_table(review: DataFrame, weekday: bool = True) -> DataFrame:
    """Calendar of the days that have reviews. Timestamps are reduced to their
    day before the distinct, so a day appears once; a NULL date gives one
    all-NULL row. The distinct is partially aggregated per task, so only
    about one row per day and task is shuffled."""
    days = review.select(F.to_date("date").alias("date")).distinct()
    cols = [date_key("date").alias("date_id"), F.col("date"), *date_parts("date")]
    if weekday:
        cols.append(weekday_name("date").alias("day_of_week"))
    return days.select(*cols)


def location_table(business: DataFrame, coordinates: bool = True) -> DataFrame:
    """One location row per business with a stable 64-bit key of business_id;
    latitude and longitude unless ``coordinates`` is False."""
    cols = [surrogate_key("business_id").alias("location_id"), "business_id", "city", "state", "postal_code"]
    if coordinates:
        cols += [to_double("latitude").alias("latitude"), to_double("longitude").alias("longitude")]
    return business.select(*cols)


def friend_table(friend_edge: DataFrame) -> DataFrame:
    """Directed friendship pairs exactly as listed (repeats, self-links kept)."""
    return friend_edge.select(F.col("user_id").cast("string"), F.col("friend_id").cast("string"))


def elite_table(elite_year: DataFrame) -> DataFrame:
    """User and elite year with their source types, rows as delivered."""
    return elite_year.select("user_id", "year")


def keyed_fact_table(review: DataFrame, business: DataFrame) -> DataFrame:
    """Review facts with the date key and the business's location key.

    The location key is a function of business_id, so the join only decides
    whether the business exists: it reads the business_id column alone. The
    business source holds each business_id once, so the id column joins as
    is; a plain shuffle on each side lets adaptive execution split the
    partition of a hot business."""
    known = business.select("business_id").withColumn("_known", F.lit(True))
    joined = review.select("review_id", "user_id", "business_id", "stars", "date").join(
        known, "business_id", "left"
    )
    return joined.select(
        "review_id", "user_id", "business_id",
        F.col("stars").cast("double").alias("stars"),
        date_key(F.to_date("date")).alias("date_id"),
        F.when(F.col("_known"), surrogate_key("business_id")).alias("location_id"),
    )


def enrich_reviews(review: DataFrame, reviewer: DataFrame, business: DataFrame) -> DataFrame:
    """Each review row with user name, business name and city, review year and
    doubled stars. Left joins keep every review, known or not."""
    users = reviewer.select("user_id", F.col("name").alias("user_name"))
    places = business.select(
        "business_id", F.col("name").alias("business_name"), F.col("city").alias("location_city")
    )
    facts = review.select(
        "review_id", "user_id", "business_id", F.col("stars").cast("double").alias("stars"), "date"
    )
    joined = facts.join(users, "user_id", "left").join(places, "business_id", "left")
    return joined.select(
        "review_id", "user_id", "business_id", "stars",
        (F.col("stars") * 2).alias("stars_review"),
        "user_name", "business_name",
        F.year("date").cast("int").alias("date_year"),
        "location_city",
    )


def wide_business_table(business: DataFrame) -> DataFrame:
    """Twenty flat columns: attributes as sorted JSON text and one column per
    weekday of opening hours. Categories are kept whole."""
    return business.select(
        "business_id", "name", "address", "city", "state", "postal_code",
        to_double("latitude").alias("latitude"),
        to_double("longitude").alias("longitude"),
        to_double("stars").alias("stars"),
        to_int("review_count", business.schema["review_count"].dataType).alias("review_count"),
        to_int("is_open", business.schema["is_open"].dataType).alias("is_open"),
        map_to_json(text_map(business, "attributes")).alias("attributes"),
        "categories",
        *flatten_hours(business, "hours"),
    )


def checkin_table(checkin: DataFrame) -> DataFrame:
    """One row per comma-separated check-in time, with its calendar day.

    Pieces that are not ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd`` keep their row
    with a NULL day. A long list is exploded inside its own task; no shuffle."""
    pieces = checkin.select("business_id", F.explode(F.split("date", ",", -1)).alias("piece"))
    return pieces.select("business_id", parse_day(F.col("piece"), trim=True).alias("checkin_date"))


def business_with_checkins(wide: DataFrame, checkins: DataFrame) -> DataFrame:
    """The wide business table repeated once per check-in, or once with a NULL
    checkin_date for a business without check-ins.

    Built as an inner join (check-ins streamed, so adaptive execution can split
    a hot business's partition) plus an anti join against the distinct
    check-in business ids (pre-aggregated, so a hot business costs one row)."""
    matched = checkins.join(wide, "business_id", "inner")
    ids = checkins.select("business_id").distinct()
    unmatched = wide.join(ids, "business_id", "left_anti").withColumn(
        "checkin_date", F.lit(None).cast("date")
    )
    cols = wide.columns + ["checkin_date"]
    return matched.select(*cols).unionByName(unmatched.select(*cols))


def open_minutes_table(business: DataFrame) -> DataFrame:
    open_days, total = weekly_open_minutes(F.col("hours"))
    return business.select("business_id", open_days.alias("open_days"), total.alias("weekly_open_minutes"))


# ---------------------------------------------------------------- jobs

def fact_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review fact table: eight typed columns per delivered review row."""
    return fact_table(read_source(spark, source_dir, "review"))


def business_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Business dimension of ten typed columns, categories cut to 255 characters."""
    return business_table(read_source(spark, source_dir, "business"))


def typed_business_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Business dimension labelled with its first listed category as ``type``."""
    return typed_business_table(read_source(spark, source_dir, "business"))


def typed_business_preview(spark: SparkSession, source_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` typed businesses with the smallest ids (binary order), whole values.

    ``orderBy().limit()`` plans as a top-k: each task keeps its best ``n`` and
    only those are merged, so no full sort runs."""
    return typed_business_table(read_source(spark, source_dir, "business")).orderBy("business_id").limit(n)


def user_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """User dimension: six typed reviewer columns, sign-up date parsed."""
    return user_table(read_source(spark, source_dir, "reviewer"))


def date_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Calendar of review days with key, parts and weekday name."""
    return date_table(read_source(spark, source_dir, "review"))


def location_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """One location row per business with a stable numeric key."""
    return location_table(read_source(spark, source_dir, "business"))


def friend_bridge(spark: SparkSession, source_dir: str) -> DataFrame:
    """Friendship link table, rows exactly as listed."""
    return friend_table(read_source(spark, source_dir, "friend_edge"))


def elite_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """Elite-year link table with source types."""
    return elite_table(read_source(spark, source_dir, "elite_year"))


def keyed_review_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review facts with date and location keys."""
    return keyed_fact_table(
        read_source(spark, source_dir, "review"), read_source(spark, source_dir, "business")
    )


def enriched_review_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each review with user name, business name, year, city and doubled stars."""
    return enrich_reviews(
        read_source(spark, source_dir, "review"),
        read_source(spark, source_dir, "reviewer"),
        read_source(spark, source_dir, "business"),
    )


def business_wide(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flat twenty-column business table."""
    return wide_business_table(read_source(spark, source_dir, "business"))


def business_checkins(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per check-in with its calendar day."""
    return checkin_table(read_source(spark, source_dir, "checkin"))


def business_weekly_open_minutes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Minutes open per week and open days of each business."""
    return open_minutes_table(read_source(spark, source_dir, "business"))


def review_distinct_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Review rows with exact repeats removed (NULL equals NULL)."""
    return read_source(spark, source_dir, "review").distinct()


# ---------------------------------------------------------------- the same results as DuckDB SQL

FACT_REVIEWS_SQL = """
SELECT business_id, user_id, review_id, CAST(date AS DATE) AS date, stars,
       TRY_CAST(useful AS INTEGER) AS useful, TRY_CAST(funny AS INTEGER) AS funny,
       TRY_CAST(cool AS INTEGER) AS cool
FROM review
"""

BUSINESS_DIMENSION_SQL = """
SELECT business_id, name, city, state, postal_code, latitude, longitude,
       substr(categories, 1, 255) AS categories, stars, review_count
FROM business
"""

TYPED_BUSINESS_DIMENSION_SQL = """
SELECT business_id, name, city, state, postal_code, latitude, longitude,
       substr(categories, 1, 255) AS categories, stars, review_count,
       trim(lower(string_split(substr(categories, 1, 255), ',')[1]), ' ') AS type
FROM business
"""

TYPED_BUSINESS_PREVIEW_SQL = TYPED_BUSINESS_DIMENSION_SQL + """
ORDER BY business_id LIMIT 100
"""

USER_DIMENSION_SQL = """
SELECT user_id, name, TRY_CAST(review_count AS INTEGER) AS review_count, average_stars,
       CASE WHEN regexp_full_match(yelping_since, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN TRY_CAST(yelping_since AS DATE)
            WHEN regexp_full_match(yelping_since, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN CAST(TRY_STRPTIME(yelping_since, '%Y-%m-%d %H:%M:%S') AS DATE)
       END AS yelping_since,
       TRY_CAST(fans AS INTEGER) AS fans
FROM reviewer
"""

DATE_DIMENSION_SQL = """
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_id, d AS date,
       CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month,
       CAST(day(d) AS INTEGER) AS day, dayname(d) AS day_of_week
FROM (SELECT DISTINCT CAST(date AS DATE) AS d FROM review)
"""

LOCATION_DIMENSION_SQL = """
SELECT ('0x' || substr(md5(business_id), 1, 15))::BIGINT AS location_id,
       business_id, city, state, postal_code, latitude, longitude
FROM business
"""

FRIEND_BRIDGE_SQL = "SELECT user_id, friend_id FROM friend_edge"

ELITE_YEARS_SQL = "SELECT user_id, year FROM elite_year"

KEYED_REVIEW_FACTS_SQL = """
SELECT r.review_id, r.user_id, r.business_id, r.stars,
       CAST(strftime(CAST(r.date AS DATE), '%Y%m%d') AS INTEGER) AS date_id,
       CASE WHEN b.business_id IS NOT NULL
            THEN ('0x' || substr(md5(r.business_id), 1, 15))::BIGINT END AS location_id
FROM review r LEFT JOIN (SELECT DISTINCT business_id FROM business) b ON r.business_id = b.business_id
"""

ENRICHED_REVIEW_FACTS_SQL = """
SELECT r.review_id, r.user_id, r.business_id, r.stars, r.stars * 2 AS stars_review,
       u.name AS user_name, b.name AS business_name,
       CAST(year(r.date) AS INTEGER) AS date_year, b.city AS location_city
FROM review r
LEFT JOIN reviewer u ON r.user_id = u.user_id
LEFT JOIN business b ON r.business_id = b.business_id
"""

BUSINESS_CHECKINS_SQL = """
WITH pieces AS (
  SELECT business_id, trim(unnest(string_split(date, ',')), ' ') AS piece FROM checkin
)
SELECT business_id,
       CASE WHEN regexp_full_match(piece, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                 THEN TRY_CAST(piece AS DATE)
            WHEN regexp_full_match(piece, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                 THEN CAST(TRY_STRPTIME(piece, '%Y-%m-%d %H:%M:%S') AS DATE)
       END AS checkin_date
FROM pieces
"""

REVIEW_DISTINCT_ROWS_SQL = "SELECT DISTINCT * FROM review"
