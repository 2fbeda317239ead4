"""Each job equals its DuckDB SQL of the same result, run by DuckDB over the same Parquet files."""

import os

import pytest

from reviewmart.plans import categories, friends, history, quality, reviews, tips, users, warehouse
from tests.compare import assert_same, duck

CASES = {
    "fact_reviews": (warehouse.fact_reviews, warehouse.FACT_REVIEWS_SQL),
    "business_dimension": (warehouse.business_dimension, warehouse.BUSINESS_DIMENSION_SQL),
    "typed_business_dimension": (warehouse.typed_business_dimension, warehouse.TYPED_BUSINESS_DIMENSION_SQL),
    "typed_business_preview": (warehouse.typed_business_preview, warehouse.TYPED_BUSINESS_PREVIEW_SQL),
    "user_dimension": (warehouse.user_dimension, warehouse.USER_DIMENSION_SQL),
    "date_dimension": (warehouse.date_dimension, warehouse.DATE_DIMENSION_SQL),
    "location_dimension": (warehouse.location_dimension, warehouse.LOCATION_DIMENSION_SQL),
    "friend_bridge": (warehouse.friend_bridge, warehouse.FRIEND_BRIDGE_SQL),
    "elite_years": (warehouse.elite_years, warehouse.ELITE_YEARS_SQL),
    "keyed_review_facts": (warehouse.keyed_review_facts, warehouse.KEYED_REVIEW_FACTS_SQL),
    "enriched_review_facts": (warehouse.enriched_review_facts, warehouse.ENRICHED_REVIEW_FACTS_SQL),
    "business_checkins": (warehouse.business_checkins, warehouse.BUSINESS_CHECKINS_SQL),
    "review_distinct_rows": (warehouse.review_distinct_rows, warehouse.REVIEW_DISTINCT_ROWS_SQL),
    "business_category_tokens": (categories.business_category_tokens, categories.BUSINESS_CATEGORY_TOKENS_SQL),
    "category_counts": (categories.category_counts, categories.CATEGORY_COUNTS_SQL),
    "category_tiers": (categories.category_tiers, categories.CATEGORY_TIERS_SQL),
    "first_category": (categories.first_category, categories.FIRST_CATEGORY_SQL),
    "most_frequent_category": (categories.most_frequent_category, categories.MOST_FREQUENT_CATEGORY_SQL),
    "typed_business_most_frequent": (
        categories.typed_business_most_frequent, categories.TYPED_BUSINESS_MOST_FREQUENT_SQL),
    "category_pair_counts": (categories.category_pair_counts, categories.CATEGORY_PAIR_COUNTS_SQL),
    "category_review_summary": (categories.category_review_summary, categories.CATEGORY_REVIEW_SUMMARY_SQL),
    "attribute_value_profile": (categories.attribute_value_profile, categories.ATTRIBUTE_VALUE_PROFILE_SQL),
    "category_city_share": (categories.category_city_share, categories.CATEGORY_CITY_SHARE_SQL),
    "review_velocity_by_business": (reviews.review_velocity_by_business, reviews.REVIEW_VELOCITY_BY_BUSINESS_SQL),
    "review_fact_upsert": (reviews.review_fact_upsert, reviews.REVIEW_FACT_UPSERT_SQL),
    "business_review_stats": (reviews.business_review_stats, reviews.BUSINESS_REVIEW_STATS_SQL),
    "monthly_reviews_by_city": (reviews.monthly_reviews_by_city, reviews.MONTHLY_REVIEWS_BY_CITY_SQL),
    "top_rated_per_city": (reviews.top_rated_per_city, reviews.TOP_RATED_PER_CITY_SQL),
    "business_review_count_reconciliation": (
        reviews.business_review_count_reconciliation, reviews.BUSINESS_REVIEW_COUNT_RECONCILIATION_SQL),
    "user_review_count_reconciliation": (
        reviews.user_review_count_reconciliation, reviews.USER_REVIEW_COUNT_RECONCILIATION_SQL),
    "elite_review_share": (reviews.elite_review_share, reviews.ELITE_REVIEW_SHARE_SQL),
    "review_duplicate_report": (reviews.review_duplicate_report, reviews.REVIEW_DUPLICATE_REPORT_SQL),
    "review_orphan_report": (reviews.review_orphan_report, reviews.REVIEW_ORPHAN_REPORT_SQL),
    "review_version_history": (history.review_version_history, history.REVIEW_VERSION_HISTORY_SQL),
    "reviewer_retention": (history.reviewer_retention, history.REVIEWER_RETENTION_SQL),
    "review_totals_by_region": (history.review_totals_by_region, history.REVIEW_TOTALS_BY_REGION_SQL),
    "elite_year_conform": (users.elite_year_conform, users.ELITE_YEAR_CONFORM_SQL),
    "reviewer_signup_rejects": (users.reviewer_signup_rejects, users.REVIEWER_SIGNUP_REJECTS_SQL),
    "reciprocal_friendships": (friends.reciprocal_friendships, friends.RECIPROCAL_FRIENDSHIPS_SQL),
    "friend_degree_distribution": (friends.friend_degree_distribution, friends.FRIEND_DEGREE_DISTRIBUTION_SQL),
    "friend_components": (friends.friend_components, friends.FRIEND_COMPONENTS_SQL),
    "friend_suggestions": (friends.friend_suggestions, friends.FRIEND_SUGGESTIONS_SQL),
    "friend_triangle_counts": (friends.friend_triangle_counts, friends.FRIEND_TRIANGLE_COUNTS_SQL),
    "friend_edge_anomalies": (friends.friend_edge_anomalies, friends.FRIEND_EDGE_ANOMALIES_SQL),
    "tip_conform": (tips.tip_conform, tips.TIP_CONFORM_SQL),
    "tip_load_with_quarantine": (tips.tip_load_with_quarantine, tips.TIP_LOAD_WITH_QUARANTINE_SQL),
    "tip_activity_by_business": (tips.tip_activity_by_business, tips.TIP_ACTIVITY_BY_BUSINESS_SQL),
    "checkin_token_rejects": (tips.checkin_token_rejects, tips.CHECKIN_TOKEN_REJECTS_SQL),
    "checkin_weekday_hour_profile": (tips.checkin_weekday_hour_profile, tips.CHECKIN_WEEKDAY_HOUR_PROFILE_SQL),
    "target_contract_check": (quality.target_contract_check, quality.TARGET_CONTRACT_CHECK_SQL),
}

SCALES = ["sf0.001", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_duckdb_sql(spark, data_root, scale, name):
    source_dir = os.path.join(data_root, scale)
    job, sql = CASES[name]
    assert_same(job(spark, source_dir), duck(source_dir), sql)


@pytest.mark.parametrize("hub_degree", [1, 3])
def test_suggestions_exact_when_most_users_are_hubs(spark, data_root, hub_degree):
    source_dir = os.path.join(data_root, "odd")
    got = friends.friend_suggestions(spark, source_dir, hub_degree=hub_degree)
    assert_same(got, duck(source_dir), friends.FRIEND_SUGGESTIONS_SQL)
