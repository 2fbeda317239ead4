"""Rows that the source tables lack, made up for each rule."""

import pytest
from pyspark.sql import functions as F

from reviewmart.functions.casts import to_int
from reviewmart.functions.hours import day_open_minutes
from reviewmart.operators.graph import pagerank
from reviewmart.operators.sketches import heavy_hitters
from reviewmart.operators.terms import letter_terms
from reviewmart.operators.topk import positions_within_groups
from reviewmart.plans.quality import source_profile
from reviewmart.plans.tips import checkin_weekday_hour_profile
from reviewmart.plans.users import conformed_elite_years
from reviewmart.streaming import loads
from reviewmart.workspace import fresh_dir


@pytest.fixture
def zone(spark):
    yield lambda name: spark.conf.set("spark.sql.session.timeZone", name)
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_trailing_newline_is_not_a_number_year_or_range(spark):
    row = spark.range(1).select(to_int(F.lit("5\n")), day_open_minutes(F.lit("8:0-9:0\n"))).first()
    assert tuple(row) == (None, None)
    years = spark.createDataFrame([("a", "2019\n"), ("a", " 2019 ")], "user_id string, year string")
    assert [tuple(r) for r in conformed_elite_years(years).collect()] == [("a", 2019)]


def test_terms_are_split_before_lower_casing(spark):
    assert spark.range(1).select(letter_terms(F.lit("İstanbul, OK2go"))).first()[0] == ["i̇stanbul", "ok", "go"]


def test_checkin_hours_as_written(spark, zone):
    zone("America/New_York")
    folder = fresh_dir(spark, "checkins")
    rows = [("b", "2021-03-14 02:30:00")]
    spark.createDataFrame(rows, "business_id string, date string").write.parquet(f"{folder}/checkin.parquet")
    assert [r.hour for r in checkin_weekday_hour_profile(spark, folder).collect()] == [2]


def test_tip_hours_in_a_half_hour_zone(spark, zone):
    zone("Asia/Kolkata")
    folder = fresh_dir(spark, "tips")
    rows = [("b", "u", "t", "2021-03-14 02:40:00", "1")]
    schema = "business_id string, user_id string, text string, date string, compliment_count string"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/tip.parquet")
    found = loads.streaming_tip_hourly_counts(spark, folder)
    assert found.select(F.date_format("window_start", "HH:mm")).first()[0] == "02:00"


def test_streams_of_folders_and_empty_streams(spark, data_root):
    tips = spark.read.parquet(f"{data_root}/sf0.001/tip.parquet")
    folder, none = fresh_dir(spark, "tips"), fresh_dir(spark, "tips")
    tips.repartition(3).write.parquet(f"{folder}/tip.parquet")
    tips.limit(0).write.parquet(f"{none}/tip.parquet")
    whole = loads.streaming_tip_hourly_counts(spark, f"{data_root}/sf0.001")
    assert sorted(map(tuple, loads.streaming_tip_hourly_counts(spark, folder).collect())) == sorted(map(tuple, whole.collect()))
    assert loads.streaming_tip_hourly_counts(spark, none).count() == 0


def test_profile_reports_stored_columns(spark, data_root):
    folder = fresh_dir(spark, "sources")
    for name in ("business", "review", "reviewer", "friend_edge", "elite_year", "checkin", "tip"):
        table = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
        if name == "business":
            table = table.drop("city").withColumn("added", F.lit(1))
        table.write.parquet(f"{folder}/{name}.parquet")
    columns = {r.column_name for r in source_profile(spark, folder).where("table_name = 'business'").collect()}
    assert "added" in columns and "city" not in columns


def test_every_key_above_a_small_share_is_reported(spark):
    rows = spark.range(40_000).select((F.col("id") % 400).cast("string").alias("key"))
    assert heavy_hitters(rows, "key", report_share=0.002).count() == 400


def test_pagerank_of_no_edges(spark):
    assert pagerank(spark.createDataFrame([], "user_id string, friend_id string")).count() == 0


def test_positions_are_unique_with_more_columns(spark):
    rows = spark.range(300_000).select("id", (F.col("id") % 3).alias("g"), F.rand(1).alias("x"), F.uuid().alias("y"))
    found = positions_within_groups(rows, "g", "id")
    assert found.select("g", "position").distinct().count() == 300_000
