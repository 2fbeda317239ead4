"""The command-line runner resolves jobs and writes their result."""

import os
import tempfile

import pytest

from reviewmart.__main__ import main, resolve
from reviewmart.plans import warehouse
from reviewmart.streaming import loads


def test_resolve_names():
    assert resolve("warehouse.fact_reviews") is warehouse.fact_reviews
    assert resolve("streaming.streaming_review_dedup") is loads.streaming_review_dedup
    for bad in ("fact_reviews", "warehouse._unknown", "nope.job", "warehouse.nothing"):
        with pytest.raises(SystemExit):
            resolve(bad)


def test_main_writes_parquet(spark, data_root):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "typed")
    main(["warehouse.typed_business_dimension", os.path.join(data_root, "sf0.001"), out])
    assert spark.read.parquet(out).count() == warehouse.typed_business_dimension(
        spark, os.path.join(data_root, "sf0.001")).count()
