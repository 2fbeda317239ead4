"""Declared schemas of the raw sources and of the warehouse targets.

Sources are read with these schemas so no inference pass runs over the data,
and so a drifting file fails loudly instead of silently changing types.
"""

from pyspark.sql import types as T

WEEKDAYS = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]

HOURS = T.StructType([T.StructField(day, T.StringType()) for day in WEEKDAYS])

BUSINESS = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("address", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("state", T.StringType()),
    T.StructField("postal_code", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("is_open", T.LongType()),
    T.StructField("attributes", T.MapType(T.StringType(), T.StringType())),
    T.StructField("categories", T.StringType()),
    T.StructField("hours", HOURS),
])

REVIEW = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("business_id", T.StringType()),
    T.StructField("stars", T.DoubleType()),
    T.StructField("useful", T.LongType()),
    T.StructField("funny", T.LongType()),
    T.StructField("cool", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("date", T.TimestampNTZType()),
])

REVIEWER = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("review_count", T.LongType()),
    T.StructField("yelping_since", T.StringType()),
    T.StructField("useful", T.LongType()),
    T.StructField("funny", T.LongType()),
    T.StructField("cool", T.LongType()),
    T.StructField("fans", T.LongType()),
    T.StructField("average_stars", T.DoubleType()),
    T.StructField("compliment_cool", T.LongType()),
])

FRIEND_EDGE = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("friend_id", T.StringType()),
])

ELITE_YEAR = T.StructType([
    T.StructField("user_id", T.StringType()),
    T.StructField("year", T.StringType()),
])

CHECKIN = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("date", T.StringType()),
])

TIP = T.StructType([
    T.StructField("business_id", T.StringType()),
    T.StructField("user_id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("compliment_count", T.StringType()),
])

PAST_REVIEW = T.StructType([
    T.StructField("review_id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("stars", T.DoubleType()),
])

SOURCES = {
    "business": BUSINESS,
    "review": REVIEW,
    "reviewer": REVIEWER,
    "friend_edge": FRIEND_EDGE,
    "elite_year": ELITE_YEAR,
    "checkin": CHECKIN,
    "tip": TIP,
}

# Sources of loads and checks, and the reviews of an older site, which only models read.
READABLE = {**SOURCES, "past_review": PAST_REVIEW}

# Column widths, in characters, declared for the flat business target.
BUSINESS_WIDE_WIDTHS = {
    "business_id": 255,
    "name": 255,
    "address": 255,
    "city": 100,
    "state": 100,
    "postal_code": 20,
    "categories": 1000,
    **{f"{day.lower()}_hours": 50 for day in WEEKDAYS},
}

# Column widths, in characters, declared for the typed business target.
BUSINESS_TYPED_WIDTHS = {
    "business_id": 255,
    "name": 255,
    "city": 100,
    "state": 100,
    "postal_code": 20,
    "categories": 255,
    "type": 255,
}

# Column widths, in characters, that warehouse tables have at least; 255 for other text.
WAREHOUSE_WIDTHS = {
    "business": BUSINESS_TYPED_WIDTHS,
    "location": {"city": 100, "state": 100, "postal_code": 20},
}
