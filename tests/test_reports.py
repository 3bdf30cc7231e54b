"""Quality, profiling, check-in and review reports against their reference SQL."""

import pytest

from starmart.plans import analytics, checkins, profiling, quality

from .compare import assert_same_rows

CASES = [
    (quality.run_quarantine_reviews, quality.QUARANTINE_REVIEWS_SQL),
    (quality.run_quarantine_checkin_items, quality.QUARANTINE_CHECKIN_ITEMS_SQL),
    (quality.run_orphan_references, quality.ORPHAN_REFERENCES_SQL),
    (quality.run_dimension_key_check, quality.DIMENSION_KEY_CHECK_SQL),
    (quality.run_checkin_duplicate_report, quality.CHECKIN_DUPLICATE_REPORT_SQL),
    (quality.run_key_skew_report, quality.KEY_SKEW_REPORT_SQL),
    (profiling.run_profile_cardinality, profiling.PROFILE_CARDINALITY_SQL),
    (profiling.run_advise_layout, profiling.ADVISE_LAYOUT_SQL),
    (profiling.run_max_key_length, profiling.MAX_KEY_LENGTH_SQL),
    (checkins.run_checkins_by_weekday_hour, checkins.CHECKINS_BY_WEEKDAY_HOUR_SQL),
    (checkins.run_checkins_by_year_month, checkins.CHECKINS_BY_YEAR_MONTH_SQL),
    (checkins.run_top_businesses_by_checkins, checkins.TOP_BUSINESSES_BY_CHECKINS_SQL),
    (checkins.run_business_checkin_span, checkins.BUSINESS_CHECKIN_SPAN_SQL),
    (checkins.run_pivot_checkins_weekday, checkins.PIVOT_CHECKINS_WEEKDAY_SQL),
    (checkins.run_checkins_by_category_hour, checkins.CHECKINS_BY_CATEGORY_HOUR_SQL),
    (checkins.run_business_activity_ratio, checkins.BUSINESS_ACTIVITY_RATIO_SQL),
    (analytics.run_reviews_by_state_year, analytics.REVIEWS_BY_STATE_YEAR_SQL),
    (analytics.run_elite_share_by_year, analytics.ELITE_SHARE_BY_YEAR_SQL),
    (analytics.run_elite_active_by_year, analytics.ELITE_ACTIVE_BY_YEAR_SQL),
    (analytics.run_reviewer_cohort_activity, analytics.REVIEWER_COHORT_ACTIVITY_SQL),
    (analytics.run_monthly_review_trend, analytics.MONTHLY_REVIEW_TREND_SQL),
    (analytics.run_stars_distribution_by_year, analytics.STARS_DISTRIBUTION_BY_YEAR_SQL),
    (analytics.run_top_reviewers_by_useful, analytics.TOP_REVIEWERS_BY_USEFUL_SQL),
    (analytics.run_category_flag_summary, analytics.CATEGORY_FLAG_SUMMARY_SQL),
    (analytics.run_popularity_band_summary, analytics.POPULARITY_BAND_SUMMARY_SQL),
    (analytics.run_rating_gap_by_business, analytics.RATING_GAP_BY_BUSINESS_SQL),
    (analytics.run_business_review_count_reconciliation, analytics.BUSINESS_REVIEW_COUNT_RECONCILIATION_SQL),
    (analytics.run_reviewer_review_count_reconciliation, analytics.REVIEWER_REVIEW_COUNT_RECONCILIATION_SQL),
    (analytics.run_city_name_variants, analytics.CITY_NAME_VARIANTS_SQL),
    (analytics.run_category_label_counts, analytics.CATEGORY_LABEL_COUNTS_SQL),
    (analytics.run_geo_grid_density, analytics.GEO_GRID_DENSITY_SQL),
    (analytics.run_band_by_thresholds, analytics.BAND_BY_THRESHOLDS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    source_dir = request.getfixturevalue(folder)
    assert_same_rows(job(spark, source_dir), sql, source_dir)
