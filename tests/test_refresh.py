"""Stored review tables that take successive deliveries."""

import datetime as dt
import os
import tempfile
from collections import Counter

import pytest

from reviewmart.operators.layers import Layers
from reviewmart.plans import refresh
from reviewmart.plans.reviews import business_review_stats_of, merge_review_facts, read_review_facts
from reviewmart.plans.warehouse import date_table
from reviewmart.sources import read_source

SCHEMA = "review_id string, user_id string, business_id string, stars double, useful long, funny long, cool long, text string, date timestamp_ntz"


def review(number, day, business="b1", stars=4.0):
    return (number, "u", business, stars, 1, 0, 0, "text", day and dt.datetime(2020, 1, day, 12))


def rows(df):
    return Counter(tuple(round(v, 9) if isinstance(v, float) else v for v in row) for row in df.collect())


def assert_equal_to_rebuild(spark, folder, delivered):
    stored = refresh.stored_review_tables(spark, folder)
    once = tempfile.mkdtemp(prefix="once-")
    merge_review_facts(spark, once, delivered)
    assert rows(stored["facts"]) == rows(read_review_facts(spark, once))
    assert rows(stored["days"]) == rows(date_table(delivered))
    columns = ["business_id", "reviews", "avg_stars", "first_day", "last_day"]
    assert rows(stored["totals"].select(columns)) == rows(business_review_stats_of(delivered).select(columns))


def test_deliveries_in_any_split_equal_a_rebuild(spark, data_root):
    delivered = read_source(spark, os.path.join(data_root, "odd"), "review")
    folder = tempfile.mkdtemp(prefix="refresh-")
    part = "pmod(xxhash64(review_id, date, useful), 10)"
    for name, condition in {"most": f"{part} < 7", "few": f"{part} = 7", "rest": f"{part} > 7", "again": f"{part} < 3"}.items():
        refresh.refresh_review_tables(spark, folder, delivered.where(condition), name)
    assert_equal_to_rebuild(spark, folder, delivered)


def test_edits_moves_and_repeats(spark):
    folder = tempfile.mkdtemp(prefix="refresh-")
    deliveries = [
        [review("r1", 1), review("r2", 2, "b2"), review("r3", 3), review("r3", 3)],
        [review("r1", 5, "b3", 1.0), review("r4", 2, None)],  # r1 moves to another business
        [review("r3", 1, stars=5.0), review("r5", 6), review("r6", None)],  # an older version of r3 comes late
    ]
    reports = [refresh.refresh_review_tables(spark, folder, spark.createDataFrame(d, SCHEMA), str(i)) for i, d in enumerate(deliveries)]
    keys = ("delivered", "new_reviews", "changed_reviews", "new_days", "reviews_stored")
    assert [tuple(r[k] for k in keys) for r in reports] == [(4, 3, 0, 3, 3), (2, 1, 1, 1, 4), (3, 2, 1, 2, 6)]
    everything = spark.createDataFrame(sum(deliveries, []), SCHEMA)
    assert_equal_to_rebuild(spark, folder, everything)

    before = Layers.open(spark, folder)
    again = refresh.refresh_review_tables(spark, folder, spark.createDataFrame(deliveries[1], SCHEMA), "1")
    after = Layers.open(spark, folder)
    assert (after.version, after.tables) == (before.version, before.tables)
    assert (again["new_reviews"], again["new_days"], again["reviews_stored"]) == (0, 0, 6)


def test_stopped_merge_leaves_no_trace(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="refresh-")
    first, second = ([review(f"r{i}", i) for i in some] for some in (range(1, 5), range(4, 9)))
    refresh.refresh_review_tables(spark, folder, spark.createDataFrame(first, SCHEMA), "first")

    def stop(self, note):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched:
        patched.setattr(Layers, "commit", stop)
        with pytest.raises(KeyboardInterrupt):
            refresh.refresh_review_tables(spark, folder, spark.createDataFrame(second, SCHEMA), "second")
    assert_equal_to_rebuild(spark, folder, spark.createDataFrame(first, SCHEMA))
    refresh.refresh_review_tables(spark, folder, spark.createDataFrame(second, SCHEMA), "second")
    assert_equal_to_rebuild(spark, folder, spark.createDataFrame(first + second, SCHEMA))


def test_each_delivery_is_read_once(spark):
    made = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            made.add(batch.num_rows)
            yield batch

    folder = tempfile.mkdtemp(prefix="refresh-")
    first = [review("r1", 1), review("r2", 2), review("r2", 2), review(None, 3, None), review(None, 4)]
    second = [review("r1", 5, "b2"), review(None, 2, "b2"), review("r3", None), review("r3", None)]
    for name, some in {"first": first, "second": second}.items():
        refresh.refresh_review_tables(spark, folder, spark.createDataFrame(some, SCHEMA).mapInArrow(counted, SCHEMA), name)
    assert made.value == len(first + second)
    assert_equal_to_rebuild(spark, folder, spark.createDataFrame(first + second, SCHEMA))


def test_an_empty_layer_is_not_added(spark):
    state = Layers.open(spark, tempfile.mkdtemp(prefix="layers-"))
    assert state.add("numbers", spark.range(5).limit(0), lambda layers: layers) == 0
    assert not state.tables and not state.changed


def test_small_deliveries_write_little(spark):
    state = Layers.open(spark, tempfile.mkdtemp(prefix="layers-"))
    for i in range(40):
        state.add("numbers", spark.range(1000 if not i else 1), lambda layers: layers)
    sizes = [n for _, n in state.tables["numbers"]]
    assert sizes[0] == 1000 and sum(sizes) == 1039 and len(sizes) <= 7
