"""Invariants: results do not depend on partitioning, and row counts are kept
where a table promises one row per input row."""

import os
from collections import Counter

import pytest

from reviewmart.operators import categories as cat
from reviewmart.operators.reviews import latest_versions
from reviewmart.plans.warehouse import (
    business_with_checkins,
    checkin_table,
    enrich_reviews,
    keyed_fact_table,
    location_table,
    typed_business_table,
    wide_business_table,
)
from reviewmart.sources import read_sources


@pytest.fixture(scope="module")
def sources(spark, data_root):
    return read_sources(spark, os.path.join(data_root, "odd"))


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


BUILDERS = {
    "typed_business": lambda s: typed_business_table(s["business"]),
    "location": lambda s: location_table(s["business"]),
    "category_counts": lambda s: cat.category_counts(cat.category_tokens(s["business"])),
    "most_frequent": lambda s: cat.most_frequent_category(
        s["business"], cat.category_counts(cat.category_tokens(s["business"]))),
    "latest_versions": lambda s: latest_versions(s["review"], carry=("text",)),
    "keyed_facts": lambda s: keyed_fact_table(s["review"], s["business"]),
    "checkin_table": lambda s: business_with_checkins(
        wide_business_table(s["business"]), checkin_table(s["checkin"])),
}


@pytest.mark.parametrize("name", sorted(BUILDERS))
def test_same_result_under_repartitioning(sources, name):
    build = BUILDERS[name]
    shuffled = {k: v.repartition(7) for k, v in sources.items()}
    assert _rows(build(sources)) == _rows(build(shuffled))


def test_row_counts_kept(sources):
    assert typed_business_table(sources["business"]).count() == sources["business"].count()
    reviews = sources["review"].count()
    assert enrich_reviews(sources["review"], sources["reviewer"], sources["business"]).count() == reviews
    assert keyed_fact_table(sources["review"], sources["business"]).count() == reviews


def test_popular_and_rare_partition_the_counts(sources):
    counts = cat.category_counts(cat.category_tokens(sources["business"]))
    for threshold in (1, 3, 10, 10000):
        popular = _rows(cat.popular(counts, threshold))
        rare = _rows(cat.rare(counts, threshold))
        assert not popular & rare and popular + rare == _rows(counts)
