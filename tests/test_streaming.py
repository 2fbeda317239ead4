"""Streams over data that arrives in several files, with restarts between them."""

import datetime as dt
import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from reviewmart import schemas
from reviewmart.operators.reviews import fact_columns
from reviewmart.sources import read_source
from reviewmart.streaming import loads


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _deliver(review, folder):
    # Each call lands one more Parquet file in the stream's folder.
    review.coalesce(1).write.mode("append").parquet(folder)


def _halves(review):
    first = F.pmod(F.xxhash64("review_id", "date", "useful", "text"), F.lit(2)) == 0
    return review.where(first), review.where(~first)


def test_fact_stream_resumes_without_loss_or_repeats(spark, data_root):
    review = read_source(spark, os.path.join(data_root, "odd"), "review")
    base = tempfile.mkdtemp(prefix="fact-stream-")
    folder, table, ckpt = f"{base}/incoming", f"{base}/faits", f"{base}/_checkpoint"
    a, b = _halves(review)
    _deliver(a, folder)
    loads.load_review_facts_stream(spark, "", table, ckpt, folder=folder)
    loads.load_review_facts_stream(spark, "", table, ckpt, folder=folder)
    _deliver(b, folder)
    loads.load_review_facts_stream(spark, "", table, ckpt, folder=folder)
    assert _rows(spark.read.parquet(table)) == _rows(fact_columns(review))


def test_dedup_remembers_ids_across_restarts(spark, data_root):
    review = read_source(spark, os.path.join(data_root, "odd"), "review")
    base = tempfile.mkdtemp(prefix="dedup-stream-")
    folder, table, ckpt = f"{base}/incoming", f"{base}/reviews", f"{base}/_checkpoint"
    a, b = _halves(review)
    _deliver(a, folder)
    loads.pass_new_reviews(spark, "", table, ckpt, folder=folder)
    _deliver(b, folder)
    _deliver(a, folder)
    loads.pass_new_reviews(spark, "", table, ckpt, folder=folder)
    ids = [r[0] for r in spark.read.parquet(table).select("review_id").collect()]
    assert len(ids) == len(set(ids)) == review.select("review_id").distinct().count()


def test_daily_counts_take_late_rows_in_later_batches(spark, data_root):
    review = read_source(spark, os.path.join(data_root, "odd"), "review")
    base = tempfile.mkdtemp(prefix="daily-stream-")
    folder, table, ckpt = f"{base}/incoming", f"{base}/counts", f"{base}/_checkpoint"
    late = review.where(F.col("date") < F.lit(dt.datetime(2016, 1, 1)))
    recent = review.where(~(F.col("date") < F.lit(dt.datetime(2016, 1, 1))) | F.col("date").isNull())
    _deliver(recent, folder)
    loads.update_daily_review_counts(spark, "", table, ckpt, folder=folder)
    _deliver(late, folder)
    loads.update_daily_review_counts(spark, "", table, ckpt, folder=folder)
    got = loads.current_counts(spark, table, ["business_id", "day"], "reviews")
    want = review.where(F.col("date").isNotNull()).groupBy("business_id", F.to_date("date").alias("day")).agg(
        F.count(F.lit(1)).alias("reviews")
    )
    assert _rows(got) == _rows(want)


def test_watermark_drops_rows_later_than_the_bound(spark):
    # Made-up review rows: one hour of on-time rows, then a row far too late.
    base = tempfile.mkdtemp(prefix="watermark-stream-")
    folder, table, ckpt = f"{base}/incoming", f"{base}/counts", f"{base}/_checkpoint"

    def rows(times):
        return spark.createDataFrame(
            [(f"r{i}-{t:%H%M}", "u", "b1", 4.0, 0, 0, 0, "ok", t) for i, t in enumerate(times)], schemas.REVIEW
        )

    day = dt.datetime(2020, 5, 1)
    _deliver(rows([day.replace(hour=1, minute=5), day.replace(hour=1, minute=40)]), folder)
    loads.append_hourly_review_counts(spark, "", table, ckpt, lateness="1 hour", folder=folder)
    _deliver(rows([day.replace(hour=9)]), folder)
    loads.append_hourly_review_counts(spark, "", table, ckpt, lateness="1 hour", folder=folder)
    _deliver(rows([day.replace(hour=1, minute=50), day.replace(hour=12)]), folder)
    loads.append_hourly_review_counts(spark, "", table, ckpt, lateness="1 hour", folder=folder)
    got = {(r["window_start"].hour, r["reviews"]) for r in spark.read.parquet(table).collect()}
    assert (1, 2) in got
    assert (1, 3) not in got
    assert (9, 1) in got
