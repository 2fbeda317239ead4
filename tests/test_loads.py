"""Merges, loads and writes: reruns, batch splits and round trips."""

import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from reviewmart.plans import load, reviews
from reviewmart.sources import read_source


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_upsert_independent_of_batches_and_order(spark, data_root):
    source = os.path.join(data_root, "odd")
    review = read_source(spark, source, "review")
    once = tempfile.mkdtemp(prefix="upsert-once-")
    reviews.merge_review_facts(spark, once, review)
    split = tempfile.mkdtemp(prefix="upsert-split-")
    half = F.pmod(F.xxhash64("review_id", "date", "useful"), F.lit(2)) == 0
    reviews.merge_review_facts(spark, split, review.where(~half))
    reviews.merge_review_facts(spark, split, review.where(half))
    reviews.merge_review_facts(spark, split, review)
    a = _rows(reviews.read_review_facts(spark, once))
    b = _rows(reviews.read_review_facts(spark, split))
    assert a == b
    assert sum(a.values()) == review.select("review_id").distinct().count()


def test_load_twice_gives_same_tables(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    url = load.embedded_url("twice")
    first = {r[0]: r[1] for r in load.load_warehouse_tables(spark, source, url).collect()}
    second = {r[0]: r[1] for r in load.load_warehouse_tables(spark, source, url).collect()}
    assert first == second
    assert first["faits"] == read_source(spark, source, "review").count()
    stored = load.read_table(spark, url, "business").select("business_id", "type")
    built = load.typed_business_table(read_source(spark, source, "business")).select("business_id", "type")
    assert _rows(stored) == _rows(built)


def test_inferred_tip_csv_keeps_rows(spark, data_root):
    source = os.path.join(data_root, "sf0.01")
    got = load.tip_csv_inferred(spark, source)
    assert got.columns == ["business_id", "date", "user_id"]
    want = read_source(spark, source, "tip").select("business_id", "date", "user_id")
    assert got.count() == want.count()
    # Inference may type the date column; rows in the standard layout must
    # come back with the same text either way.
    standard = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
    as_text = got.select(
        "business_id", F.date_format("date", "yyyy-MM-dd HH:mm:ss").alias("date"), "user_id"
    ) if dict(got.dtypes)["date"].startswith("timestamp") else got
    got_std = _rows(as_text.where(F.col("date").rlike(standard)))
    want_std = _rows(want.where(F.col("date").rlike(standard)))
    assert not want_std - got_std
    assert sum((got_std - want_std).values()) <= want.where(~F.col("date").rlike(standard)).count()


def test_tip_quarantine_holds_every_other_row(spark, data_root):
    from reviewmart.plans import tips

    source = os.path.join(data_root, "odd")
    tip = read_source(spark, source, "tip")
    base = tempfile.mkdtemp(prefix="tips-")
    good = tips.load_tips(tip, f"{base}/tip", f"{base}/quarantine")
    bad = spark.read.parquet(f"{base}/quarantine")
    assert good.count() + bad.count() == tip.count()
    assert good.where(F.col("date").isNull() | F.col("compliment_count").isNull()).count() == 0
    reasons = {r[0] for r in bad.select("reason").distinct().collect()}
    assert reasons <= {"date", "compliment_count", "date_and_compliment_count"} and reasons
    assert _rows(bad.drop("reason")) <= _rows(tip)


def test_lake_load_resumes_and_ignores_uncommitted_folders(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    target = os.path.join(tempfile.mkdtemp(prefix="lake-"), "warehouse")
    first = {r[0]: r[1] for r in load.load_warehouse_lake(spark, source, target, "day1").collect()}
    commits = spark.read.parquet(f"{target}/_commits").count()
    assert {r[0]: r[1] for r in load.load_warehouse_lake(spark, source, target, "day1").collect()} == first
    assert spark.read.parquet(f"{target}/_commits").count() == commits
    # A half-written folder from a stopped run: present on disk, never committed.
    fact = load.fact_table(read_source(spark, source, "review"))
    fact.limit(5).write.parquet(f"{target}/faits/load=day2-stopped")
    second = {r[0]: r[1] for r in load.load_warehouse_lake(spark, source, target, "day2").collect()}
    assert second == first
    assert _rows(load.read_lake_table(spark, target, "faits")) == _rows(fact)
