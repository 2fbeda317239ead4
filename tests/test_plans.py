"""Physical-plan checks: built-in expressions only, no Cartesian products,
pruned scans, and no shuffle where a job needs none."""

import os

import pytest

from reviewmart.plans import categories, friends, quality, reviews, tips, users, warehouse

JOBS = [
    warehouse.fact_reviews, warehouse.typed_business_dimension, warehouse.user_dimension,
    warehouse.date_dimension, warehouse.location_dimension, warehouse.keyed_review_facts,
    warehouse.enriched_review_facts, warehouse.business_wide, warehouse.business_checkins,
    categories.category_counts, categories.most_frequent_category, categories.category_pair_counts,
    categories.category_review_summary, categories.category_yearly_rating,
    reviews.business_review_stats, reviews.monthly_reviews_by_city, reviews.top_rated_per_city,
    reviews.elite_review_share, reviews.review_duplicate_report, reviews.review_orphan_report,
    reviews.top_review_terms_by_stars, reviews.approx_distinct_reviewers,
    reviews.approx_review_length_quantiles, reviews.approx_most_reviewed_businesses,
    users.user_activity_summary, friends.reciprocal_friendships, friends.friend_degree_distribution,
    friends.friend_triangle_counts, friends.friend_edge_anomalies, tips.tip_activity_by_business,
    tips.checkin_weekday_hour_profile, quality.source_profile, quality.target_contract_check,
    quality.business_scorecard,
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_or_cartesian_operators(spark, data_root, job):
    plan = physical(job(spark, os.path.join(data_root, "sf0.001")))
    assert not [op for op in FORBIDDEN if op in plan]


def test_typed_dimension_is_one_pruned_scan(spark, data_root):
    plan = physical(warehouse.typed_business_dimension(spark, os.path.join(data_root, "sf0.001")))
    assert "Exchange" not in plan and "Join" not in plan
    assert "attributes" not in plan and "hours" not in plan


def test_review_reports_do_not_read_text(spark, data_root):
    df = reviews.business_review_stats(spark, os.path.join(data_root, "sf0.001"))
    scans = [line for line in physical(df).splitlines() if "FileScan" in line]
    assert scans and all("text" not in line for line in scans)


SKEW_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
}


def test_hot_business_partition_is_split(spark, data_root):
    """With broadcast off and small skew thresholds standing in for large
    data, the review-to-business join of the enriched facts is split around
    the hot business instead of running it in one task."""
    saved = {k: spark.conf.get(k, None) for k in SKEW_SETTINGS}
    try:
        for k, v in SKEW_SETTINGS.items():
            spark.conf.set(k, v)
        df = warehouse.enriched_review_facts(spark, os.path.join(data_root, "sf0.1"))
        df.collect()
        assert "SortMergeJoin(skew=true)" in physical(df)
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
