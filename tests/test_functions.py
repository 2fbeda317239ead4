"""Column helpers on hand-built rows, including malformed ones."""

import datetime as dt

from pyspark.sql import functions as F

from reviewmart.functions.casts import to_int
from reviewmart.functions.dates import date_key, parse_day, parse_timestamp, weekday_name
from reviewmart.functions.hours import day_open_minutes, weekly_open_minutes
from reviewmart.functions.nested import map_to_json
from reviewmart.functions.text import normalize, truncate
from reviewmart import schemas


def test_to_int_text(spark):
    rows = [(" 4 ",), ("1.0",), ("3.7",), ("x",), ("1e2",), ("3000000000",), ("n/a",), ("",), (None,),
            ("-1",), ("1.",), ("007",)]
    df = spark.createDataFrame(rows, "v string")
    got = [r[0] for r in df.select(to_int("v")).collect()]
    assert got == [4, 1, None, None, None, None, None, None, None, None, None, 7]


def test_to_int_long_out_of_range(spark):
    df = spark.createDataFrame([(3000000000,), (-5,), (None,)], "v long")
    got = [r[0] for r in df.select(to_int("v", df.schema["v"].dataType)).collect()]
    assert got == [None, -5, None]


def test_parse_day(spark):
    rows = [("2020-02-29",), ("2020-02-30",), ("2020-01-01 10:00:00",), ("2019/01/01",),
            ("2020-01-01 25:00:00",), ("n/a",), ("",), ("2020-1-1",), (None,)]
    df = spark.createDataFrame(rows, "v string")
    got = [r[0] for r in df.select(parse_day("v")).collect()]
    assert got == [dt.date(2020, 2, 29), None, dt.date(2020, 1, 1), None, None, None, None, None, None]


def test_parse_timestamp(spark):
    rows = [("2014-12-06T08:53:19",), ("2014-12-06 08:53:19",), ("2014-12-06",), ("06/12/2014",), ("",)]
    df = spark.createDataFrame(rows, "v string")
    got = [r[0] for r in df.select(parse_timestamp("v")).collect()]
    assert got[0] == dt.datetime(2014, 12, 6, 8, 53, 19)
    assert got[1] == dt.datetime(2014, 12, 6, 8, 53, 19)
    assert got[2] == dt.datetime(2014, 12, 6, 0, 0, 0)
    assert got[3] is None and got[4] is None


def test_calendar_parts(spark):
    df = spark.createDataFrame([(dt.date(2023, 1, 1),), (None,)], "d date")
    got = df.select(date_key("d"), weekday_name("d")).collect()
    assert tuple(got[0]) == (20230101, "Sunday")
    assert tuple(got[1]) == (None, None)


def test_truncate_counts_characters(spark):
    df = spark.createDataFrame([("é" * 300,), (None,)], "v string")
    got = [r[0] for r in df.select(truncate("v", 255)).collect()]
    assert len(got[0]) == 255 and got[1] is None


def test_normalize_strips_spaces_not_tabs(spark):
    df = spark.createDataFrame([("  FOOD ",), ("\tBars ",)], "v string")
    assert [r[0] for r in df.select(normalize("v")).collect()] == ["food", "\tbars"]


def test_open_minutes(spark):
    rows = [("9:0-17:0",), ("18:0-2:0",), ("0:0-0:0",), ("9:30-9:30",), ("25:0-1:0",), ("closed",)]
    df = spark.createDataFrame(rows, "v string")
    assert [r[0] for r in df.select(day_open_minutes(F.col("v"))).collect()] == [480, 480, 1440, 1440, None, None]


def test_weekly_open_minutes(spark):
    hours = schemas.HOURS
    df = spark.createDataFrame(
        [(("9:0-17:0", None, None, None, None, None, None),), (None,),
         (("9:0-17:0", "bad", None, None, None, None, None),)],
        f"hours {hours.simpleString()}",
    )
    days, total = weekly_open_minutes(F.col("hours"))
    got = [tuple(r) for r in df.select(days, total).collect()]
    assert got == [(1, 480), (None, None), (2, None)]


def test_map_to_json_sorted_compact(spark):
    df = spark.createDataFrame(
        [({"b": "x", "a": "{'lot': True}", "é": "u'free'"},), ({},), (None,)], "m map<string,string>"
    )
    got = [r[0] for r in df.select(map_to_json("m")).collect()]
    assert got == ['{"a":"{\'lot\': True}","b":"x","é":"u\'free\'"}', "{}", None]
