"""Property tests: parsers and tokenisers against plain-Python statements of
the same rules, on generated text (each example is a batch of strings
evaluated in one Spark job)."""

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reviewmart.functions.casts import to_int
from reviewmart.functions.dates import parse_day
from reviewmart.functions.hours import day_open_minutes
from reviewmart.operators.categories import category_pieces, first_token

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

digits = st.text(alphabet="0123456789", min_size=1, max_size=4)
date_like = st.one_of(
    st.builds(lambda y, m, d: f"{y}-{m}-{d}", digits, digits, digits),
    st.builds(lambda y, m, d, h, mi, s: f"{y}-{m}-{d} {h}:{mi}:{s}", digits, digits, digits, digits, digits, digits),
    st.dates(min_value=dt.date(1900, 1, 1), max_value=dt.date(2100, 12, 31)).map(str),
    st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2100, 1, 1)).map(
        lambda t: t.strftime("%Y-%m-%d %H:%M:%S")),
    st.text(alphabet="0123456789-: /Tn/a", max_size=20),
)


def py_parse_day(text):
    if text is None:
        return None
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", text):
        fmt = "%Y-%m-%d"
    elif re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", text):
        fmt = "%Y-%m-%d %H:%M:%S"
    else:
        return None
    try:
        return dt.datetime.strptime(text, fmt).date()
    except ValueError:
        return None


def py_to_int(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[0-9]+(\.0+)?", t):
        return None
    v = int(t.split(".")[0])
    return v if v <= 2**31 - 1 else None


def py_minutes(text):
    m = re.fullmatch(r"([0-9]{1,2}):([0-9]{1,2})-([0-9]{1,2}):([0-9]{1,2})", text)
    if not m:
        return None
    h1, m1, h2, m2 = map(int, m.groups())
    if h1 > 23 or h2 > 23 or m1 > 59 or m2 > 59:
        return None
    start, end = h1 * 60 + m1, h2 * 60 + m2
    if end > start:
        return end - start
    if end < start:
        return end + 1440 - start
    return 1440


def py_tokens(categories, width=255):
    if categories is None:
        return None
    return [piece.lower().strip(" ") for piece in categories[:width].split(",")]


def _evaluate(spark, values, column):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(column).collect()]


@SETTINGS
@given(st.lists(date_like, min_size=50, max_size=200))
def test_parse_day_matches_python(spark, values):
    assert _evaluate(spark, values, parse_day(F.col("v"))) == [py_parse_day(v) for v in values]


@SETTINGS
@given(st.lists(st.one_of(
    st.integers(min_value=0, max_value=2**33).map(str),
    st.builds(lambda n, z: f" {n}.{z} ", st.integers(0, 10**6), st.text(alphabet="0", max_size=3)),
    st.text(alphabet="0123456789.+- n/ae", max_size=8),
), min_size=50, max_size=200))
def test_to_int_matches_python(spark, values):
    assert _evaluate(spark, values, to_int(F.col("v"))) == [py_to_int(v) for v in values]


@SETTINGS
@given(st.lists(st.one_of(
    st.builds(lambda a, b, c, d: f"{a}:{b}-{c}:{d}", st.integers(0, 30), st.integers(0, 70),
              st.integers(0, 30), st.integers(0, 70)),
    st.text(alphabet="0123456789:- ", max_size=12),
), min_size=50, max_size=200))
def test_open_minutes_match_python(spark, values):
    assert _evaluate(spark, values, day_open_minutes(F.col("v"))) == [py_minutes(v) for v in values]


category_text = st.one_of(
    st.none(),
    st.lists(st.text(alphabet="abcXYZ \t&/éÉ", max_size=12), max_size=12).map(",".join),
    st.text(alphabet="ab ,É", min_size=200, max_size=400),
)


@SETTINGS
@given(st.lists(category_text, min_size=30, max_size=120))
def test_category_tokens_match_python(spark, values):
    got = _evaluate(spark, values, category_pieces(F.col("v")))
    assert got == [py_tokens(v) for v in values]
    firsts = _evaluate(spark, values, first_token(F.col("v")))
    assert firsts == [None if t is None else t[0] for t in (py_tokens(v) for v in values)]


def py_parse_timestamp(text):
    if text is None:
        return None
    for pattern, fmt in (
        (r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}", "%Y-%m-%d %H:%M:%S"),
        (r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}", "%Y-%m-%dT%H:%M:%S"),
        (r"[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"),
    ):
        if re.fullmatch(pattern, text):
            try:
                return dt.datetime.strptime(text, fmt)
            except ValueError:
                return None
    return None


@SETTINGS
@given(st.lists(st.one_of(
    date_like,
    st.datetimes(min_value=dt.datetime(1950, 1, 1), max_value=dt.datetime(2050, 1, 1)).map(
        lambda t: t.strftime("%Y-%m-%dT%H:%M:%S")),
    st.dates(min_value=dt.date(1950, 1, 1), max_value=dt.date(2050, 1, 1)).map(lambda d: d.strftime("%d/%m/%Y")),
), min_size=50, max_size=200))
def test_parse_timestamp_matches_python(spark, values):
    from reviewmart.functions.dates import parse_timestamp

    assert _evaluate(spark, values, parse_timestamp(F.col("v"))) == [py_parse_timestamp(v) for v in values]


attribute_maps = st.one_of(
    st.none(),
    st.dictionaries(
        st.text(alphabet="abcXYZé_", min_size=1, max_size=8),
        st.one_of(st.none(), st.text(alphabet="abc'{}: \"\\éTrueFals", max_size=15)),
        max_size=6,
    ),
)


@SETTINGS
@given(st.lists(attribute_maps, min_size=20, max_size=80))
def test_attribute_json_matches_python(spark, values):
    import json

    from reviewmart.functions.nested import map_to_json

    df = spark.createDataFrame([(v,) for v in values], "m map<string,string>")
    got = [r[0] for r in df.select(map_to_json("m")).collect()]
    want = [
        None if v is None else json.dumps(dict(sorted(v.items())), ensure_ascii=False, separators=(",", ":"))
        for v in values
    ]
    assert got == want


review_rows = st.lists(
    st.tuples(
        st.sampled_from(["r1", "r2", "r3", "r4"]),
        st.sampled_from(["u1", "u2", None]),
        st.sampled_from(["b1", "b2"]),
        st.one_of(st.none(), st.sampled_from([1.0, 3.0, 5.0])),
        st.one_of(st.none(), st.integers(0, 3)),
        st.one_of(st.none(), st.integers(0, 2)),
        st.one_of(st.none(), st.integers(0, 2)),
        st.sampled_from(["t1", "t2"]),
        st.one_of(st.none(), st.sampled_from([dt.datetime(2020, 1, 1), dt.datetime(2021, 6, 1, 12)])),
    ),
    min_size=1,
    max_size=40,
)


def _key(value):
    # NULL sorts below every value, as in the struct ordering.
    return (0, 0) if value is None else (1, value)


@SETTINGS
@given(review_rows)
def test_latest_versions_match_python(spark, rows):
    from reviewmart import schemas
    from reviewmart.operators.reviews import latest_versions

    df = spark.createDataFrame(rows, schemas.REVIEW)
    got = {r["review_id"]: tuple(r) for r in latest_versions(df).collect()}
    order = ["date", "stars", "useful", "funny", "cool", "user_id", "business_id"]
    index = {c: i for i, c in enumerate(["review_id", "user_id", "business_id", "stars", "useful", "funny", "cool", "text", "date"])}
    want = {}
    for row in rows:
        best = want.get(row[0])
        if best is None or [_key(row[index[c]]) for c in order] > [_key(best[index[c]]) for c in order]:
            want[row[0]] = row
    assert set(got) == set(want)
    for rid, row in want.items():
        assert got[rid] == (rid, *[row[index[c]] for c in order])


@SETTINGS
@given(
    st.lists(st.tuples(st.sampled_from("abc"), st.integers(0, 10**6), st.integers(0, 5)), min_size=1, max_size=300,
             unique_by=lambda r: (r[0], r[1])),
    st.integers(1, 7),
    st.sampled_from([1, 3, 16]),
)
def test_top_k_matches_python(spark, rows, k, buckets):
    from reviewmart.operators.topk import top_k_per_group

    df = spark.createDataFrame(rows, "g string, id long, score int")
    got = top_k_per_group(df, ["g"], [F.col("score").desc(), F.col("id").asc()], k, ["id"], buckets=buckets)
    got = {(r["g"], r["rank"]): r["id"] for r in got.collect()}
    want = {}
    for g in {r[0] for r in rows}:
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:k]
        want.update({(g, i + 1): r[1] for i, r in enumerate(ordered)})
    assert got == want


@SETTINGS
@given(st.lists(
    st.tuples(st.sampled_from(["big"] * 6 + ["x", "y", "z"]), st.integers(0, 10**9)),
    min_size=1, max_size=400, unique_by=lambda r: r,
))
def test_positions_within_groups_match_python(spark, rows):
    from reviewmart.operators.topk import positions_within_groups

    df = spark.createDataFrame(rows, "g string, v long")
    got = {(r["g"], r["v"]): r["position"] for r in positions_within_groups(df, "g", "v").collect()}
    want = {}
    for g in {r[0] for r in rows}:
        for i, v in enumerate(sorted(r[1] for r in rows if r[0] == g)):
            want[(g, v)] = i + 1
    assert got == want


@SETTINGS
@given(review_rows)
def test_duplicate_report_matches_python(spark, rows):
    from collections import Counter, defaultdict

    from reviewmart import schemas
    from reviewmart.operators.reviews import duplicate_report

    df = spark.createDataFrame(rows, schemas.REVIEW)
    got = {r["review_id"]: (r["rows"], r["versions"], r["latest_date"]) for r in duplicate_report(df).collect()}
    by_id = defaultdict(list)
    for row in rows:
        by_id[row[0]].append(row)
    want = {}
    for rid, group in by_id.items():
        if len(group) > 1:
            dates = [r[8] for r in group if r[8] is not None]
            want[rid] = (len(group), len(Counter(group)), max(dates) if dates else None)
    assert got == want


@SETTINGS
@given(
    st.lists(st.sampled_from(["b1", "b2", "b3", "b4"]), min_size=1, max_size=4, unique=True),
    st.lists(st.tuples(st.sampled_from(["b1", "b2", "b9"]),
                       st.one_of(st.none(), st.dates(dt.date(2020, 1, 1), dt.date(2020, 1, 3)))), max_size=25),
)
def test_business_with_checkins_matches_python(spark, businesses, checkins):
    from collections import Counter

    from reviewmart.plans.warehouse import business_with_checkins

    wide = spark.createDataFrame([(b, b.upper()) for b in businesses], "business_id string, name string")
    rows = spark.createDataFrame(checkins, "business_id string, checkin_date date")
    got = Counter(tuple(r) for r in business_with_checkins(wide, rows).collect())
    want = Counter()
    for b in businesses:
        mine = [d for c, d in checkins if c == b]
        for d in mine or [None]:
            want[(b, b.upper(), d)] += 1
    assert got == want


day_text = st.one_of(
    st.none(),
    st.builds(lambda a, b, c, d: f"{a}:{b}-{c}:{d}", st.integers(0, 25), st.integers(0, 61),
              st.integers(0, 25), st.integers(0, 61)),
    st.sampled_from(["0:0-0:0", "closed", ""]),
)


@SETTINGS
@given(st.lists(st.one_of(st.none(), st.tuples(*[day_text] * 7)), min_size=10, max_size=60))
def test_weekly_open_minutes_match_python(spark, weeks):
    from reviewmart import schemas
    from reviewmart.functions.hours import weekly_open_minutes

    df = spark.createDataFrame([(w,) for w in weeks], f"hours {schemas.HOURS.simpleString()}")
    days, total = weekly_open_minutes(F.col("hours"))
    got = [tuple(r) for r in df.select(days, total).collect()]
    want = []
    for week in weeks:
        if week is None:
            want.append((None, None))
            continue
        present = [d for d in week if d is not None]
        minutes = [py_minutes(d) for d in present]
        want.append((len(present), None if any(m is None for m in minutes) else sum(minutes)))
    assert got == want
