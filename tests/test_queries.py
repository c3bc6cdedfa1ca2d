"""Compare each query that has a SQL equivalent with its reference SQL, on sample tables with edge-case rows added."""

import pytest

from starsift.queries import (
    directories,
    graph,
    ratings,
    reports,
    stored_model,
    training,
    upkeep,
)
from tests.compare import assert_matches_sql

SQL_BY_TRANSFORM = {
    ratings.clean_reviews: ratings.CLEAN_REVIEWS_SQL,
    ratings.cleaning_audit: ratings.CLEANING_OUTCOMES_SQL,
    ratings.user_stats: ratings.USER_STATS_SQL,
    ratings.product_stats: ratings.PRODUCT_STATS_SQL,
    ratings.global_stats: ratings.GLOBAL_STATS_SQL,
    ratings.rating_value_counts: ratings.RATING_VALUE_COUNTS_SQL,
    ratings.product_title_ratings: ratings.FULL_RANKING_SQL,
    ratings.popular_products: ratings.POPULAR_PRODUCTS_SQL,
    ratings.popular_products_by_year: ratings.POPULAR_PRODUCTS_BY_YEAR_SQL,
    ratings.monthly_product_ratings: ratings.MONTHLY_PRODUCT_RATINGS_SQL,
    ratings.repeat_ratings: ratings.REPEAT_RATINGS_SQL,
    ratings.most_helpful_reviews: ratings.MOST_HELPFUL_REVIEWS_SQL,
    directories.user_lookup: directories.USER_LOOKUP_SQL,
    directories.product_lookup: directories.PRODUCT_LOOKUP_SQL,
    directories.indexed_ratings: directories.RATING_MATRIX_SQL,
    directories.resolve_requested_users: directories.RESOLVED_USERS_SQL,
    directories.search_users: directories.USER_HITS_SQL,
    directories.search_products: directories.PRODUCT_HITS_SQL,
    directories.search_term_hit_counts: directories.HIT_COUNTS_SQL,
    directories.search_product_profiles: directories.PRODUCT_SEARCH_STATS_SQL,
    directories.search_user_profiles: directories.USER_SEARCH_STATS_SQL,
    reports.export_user_histories: reports.EXPORTED_USER_HISTORIES_SQL,
    reports.export_product_reviews: reports.EXPORTED_PRODUCT_REVIEWS_SQL,
    reports.export_similar_products: reports.EXPORTED_SIMILAR_PRODUCTS_SQL,
    reports.export_rating_distribution: reports.RATING_DISTRIBUTION_SQL,
    reports.export_top_products: reports.EXPORTED_TOP_PRODUCTS_SQL,
    reports.publish_all_reports: reports.MANIFEST_SQL,
    reports.user_page_report: reports.USER_PAGES_SQL,
    reports.user_pages_from_saved_model: reports.USER_PAGE_RECOMMENDATIONS_SQL,
    reports.export_page_downloads: reports.DOWNLOAD_MANIFEST_SQL,
    reports.product_page_report: reports.PRODUCT_PAGES_SQL,
    reports.global_page_report: reports.OVERVIEW_PAGES_SQL,
    reports.viewed_user_histories: reports.VIEWED_USER_HISTORIES_SQL,
    reports.viewed_product_reviews: reports.VIEWED_PRODUCT_REVIEWS_SQL,
    reports.overlooked_top_products: reports.OVERLOOKED_TOP_PRODUCTS_SQL,
    training.recommend_after_model_failure: training.FALLBACK_RECOMMENDATIONS_SQL,
    stored_model.score_saved_model: stored_model.DECODED_RECOMMENDATIONS_SQL,
    stored_model.recommend_unrated_products: stored_model.TOP_UNRATED_PRODUCTS_SQL,
    stored_model.best_users_for_products: stored_model.TOP_USERS_SQL,
    stored_model.nearest_products_by_factors: stored_model.NEAREST_PRODUCTS_SQL,
    stored_model.recommendation_exposure: stored_model.EXPOSURE_SQL,
    stored_model.explain_recommendations: stored_model.EXPLAINED_RECOMMENDATIONS_SQL,
    stored_model.saved_model_health: stored_model.MODEL_HEALTH_SQL,
    upkeep.merge_latest_ratings: upkeep.LATEST_RATINGS_SQL,
    upkeep.refresh_product_stats: upkeep.REFRESHED_PRODUCT_STATS_SQL,
    upkeep.extend_id_indexes: upkeep.EXTENDED_INDEXES_SQL,
    upkeep.merge_current_names: upkeep.CURRENT_NAMES_SQL,
    graph.co_reviewed_products: graph.CO_REVIEWED_PRODUCTS_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_TRANSFORM, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, awkward_data, query):
    assert_matches_sql(
        query(spark, awkward_data), SQL_BY_TRANSFORM[query], awkward_data
    )
